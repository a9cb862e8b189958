"""Encode and decode the tick wire format: a JSON object with five fields, keyed by symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import payloads
from tickloom.functions.payloads import SCALAR_TYPE, TEXT
from tickloom.market import LIVE_TOPIC
from tickloom.operators.relational import with_columns_once
from tickloom.operators.validation import COMPLETE_TICK_CONSTRAINTS, validate_rows

TICK_COLUMNS = ("symbol", "price", "volume", "ts", "source")
MESSAGE_FIELDS = f"symbol {TEXT}, price {SCALAR_TYPE}, volume {SCALAR_TYPE}, timestamp {SCALAR_TYPE}, source {TEXT}"

_RESPONSE_BITS, _ENTRY_BITS = 40, 22

# The compact format that `encode_ticks` writes: fixed field order, no whitespace, no escapes and plain numbers.
_PLAIN_TEXT_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_INTEGER_PATTERN = r"(?:0|[1-9]\d{0,16}+)"
_COMPACT_MESSAGE_PATTERN = (
    rf'^\{{"symbol":{_PLAIN_TEXT_PATTERN},"price":{_PLAIN_INTEGER_PATTERN}(?:\.\d{{1,20}}+)?,"volume":{_PLAIN_INTEGER_PATTERN},'
    rf'"timestamp":"{payloads.ISO_LOCAL_DATETIME_PATTERN}","source":{_PLAIN_TEXT_PATTERN}\}}\z'
)


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode each `msg_value` into tick columns. Invalid messages get a `reason` and null tick columns.

    Volumes are truncated. Timestamps have no time zone; they are read as UTC and truncated to whole seconds.
    """
    validated = validate_rows(_parse_tick_fields(messages), COMPLETE_TICK_CONSTRAINTS)
    return validated.withColumns(
        {name: F.when(F.isnull("reason"), F.col(name)) for name in TICK_COLUMNS}
    )


def decode_valid_ticks(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Return the ticks that `decode_ticks` accepts, with `message_id` and `received_at`, optionally filtered by topic."""
    filtered = messages if topic is None else messages.filter(F.col("topic") == topic)
    return (
        _parse_tick_fields(filtered)
        .select("message_id", "received_at", *TICK_COLUMNS)
        .dropna(subset=TICK_COLUMNS)
    )


def decode_live_ticks(messages: DataFrame) -> DataFrame:
    """Return the valid ticks from the live topic."""
    return decode_valid_ticks(messages, LIVE_TOPIC)


def entry_message_id(response_id: Column, entry_index: Column) -> Column:
    """Return a deterministic message id for a response entry, increasing by response and then by entry.

    Ids are unique across a trillion consecutive response ids with four million entries each, and are greater than
    the tick ids used when the store is replayed.
    """
    shifted_response_id = F.shiftleft(
        F.pmod(response_id, F.lit(1 << _RESPONSE_BITS)), _ENTRY_BITS
    )
    return (
        (1 << (_RESPONSE_BITS + _ENTRY_BITS))
        + shifted_response_id
        + F.pmod(entry_index, F.lit(1 << _ENTRY_BITS))
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Add `msg_key` and `msg_value` in the format that `decode_ticks` reads. All tick columns must be non-null."""
    # Formatted here because to_json would add a time zone and keep only milliseconds.
    timestamp = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp")
    message = payloads.to_json_document(
        "symbol", "price", "volume", timestamp, "source"
    )
    return ticks.withColumns({"msg_key": F.col("symbol"), "msg_value": message})


def _parse_tick_fields(messages: DataFrame) -> DataFrame:
    """Add the tick columns, each null if it cannot be parsed, and a `reason` if the message is not a JSON object.

    Nearly all messages use the compact format. Splitting those on quotes takes a quarter of the time of JSON
    parsing, which matters on the largest table. All others are parsed against the declared schema.
    """
    value = F.col("msg_value")
    tokens = F.col("_pieces")
    message = payloads.sole_object(F.col("_values"))
    tokenized = with_columns_once(
        messages,
        _pieces=F.when(value.rlike(_COMPACT_MESSAGE_PATTERN), F.split(value, '"')),
    )
    parsed = with_columns_once(
        tokenized,
        _values=F.when(tokens.isNull(), payloads.parse_values(value, MESSAGE_FIELDS)),
    )
    token_fields = _fields_from_tokens(tokens)
    json_fields = _fields_from_json(message)
    fields = {
        name: F.coalesce(token_fields[name], json_fields[name]) for name in TICK_COLUMNS
    }
    reason = F.when(tokens.isNull() & message.isNull(), "malformed")
    return with_columns_once(parsed, **fields, reason=reason).drop("_pieces", "_values")


def _fields_from_tokens(tokens: Column) -> dict[str, Column]:
    delimiters = F.lit(":,")
    return {
        "symbol": tokens[3],
        "price": F.btrim(tokens[6], delimiters).cast("double"),
        "volume": F.btrim(tokens[8], delimiters).cast("bigint"),
        "ts": F.substring_index(tokens[11], ".", 1).try_cast("timestamp"),
        "source": tokens[15],
    }


def _fields_from_json(message: Column) -> dict[str, Column]:
    return {
        "symbol": payloads.text(message["symbol"]),
        "price": payloads.number(message["price"]),
        "volume": payloads.whole_number(message["volume"]),
        "ts": payloads.parse_time(
            message["timestamp"], payloads.ISO_LOCAL_DATETIME_PATTERN
        ),
        "source": payloads.text(message["source"]),
    }
