"""Parse typed values from untrusted JSON without failing the task on malformed input.

A body is parsed against a declared schema whose leaf fields are `TEXT`, `SCALAR_TYPE` or `ANY_TYPE`.
A value of the wrong type becomes null without affecting other fields or elements.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only a JSON string casts to binary, which distinguishes "12" from 12. Read it with `text`.
TEXT = "binary"
# The string form of any value, quoted or not. Read it with `number`, `whole_number` or a timestamp parser.
SCALAR_TYPE = "string"
# Not null whenever the key is present, even when its value is JSON null.
ANY_TYPE = "variant"

_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\z"
_MAX_MAGNITUDE = 1e18
# Randomized so that a payload cannot spoof the end of the wrapper array.
_END_SENTINEL = secrets.token_hex(8)
# Eighteen integer digits cover exactly the magnitudes below `_MAX_MAGNITUDE`.
_DECIMAL_TYPE = "decimal(38,20)"
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# Regex patterns for the date and timestamp formats supported by `parse_time`.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
DATETIME_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
DATE_OPTIONAL_TIME_PATTERN = DATE_PATTERN + r"(?: \d\d:\d\d:\d\d)?"
ISO_LOCAL_DATETIME_PATTERN = DATE_PATTERN + r"T\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"


def parse_object(body: Column, fields: str) -> Column:
    """Parse `body` into a struct of the given DDL fields; null unless it is exactly one JSON object."""
    # Binding the parsed values to a lambda argument lets them be referenced twice but parsed only once.
    return F.transform(F.array(parse_values(body, fields)), sole_object)[0]


def parse_values(body: Column, fields: str) -> Column:
    """Parse `body` into an array of structs ending in a sentinel. This is the expensive step of `parse_object`.

    The body is wrapped in an array because Spark would otherwise stop parsing after the first value.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',{{"_end":"{_END_SENTINEL}"}}]'))
    )
    return F.try_variant_get(wrapped, "$", f"array<struct<{fields}, _end string>>")


def sole_object(values: Column) -> Column:
    """Return the first value if only the sentinel follows it, else null. This is the cheap step of `parse_object`."""
    return F.when(F.get(values, 1)["_end"] == _END_SENTINEL, F.get(values, 0))


def text(value: Column) -> Column:
    """Extract the string from a `TEXT` or `ANY_TYPE` field; null for non-string values."""
    return value.try_cast(TEXT).cast("string")


def number(value: Column) -> Column:
    """Parse a decimal number with magnitude below 1e18 to the nearest double; null for anything else."""
    double_value = value.try_cast("double")
    in_range = (F.abs(double_value) < _MAX_MAGNITUDE) | value.try_cast(
        _DECIMAL_TYPE
    ).isNotNull()
    return F.when(
        value.rlike(r"^-?\d{1,17}(\.\d+)?\z")
        | (value.rlike(_DECIMAL_PATTERN) & in_range),
        double_value,
    )


def whole_number(value: Column) -> Column:
    """Parse any input `number` accepts to a bigint, truncating toward zero with no floating-point conversion."""
    return F.when(value.rlike(r"^-?\d{1,18}\z"), value.try_cast("bigint")).otherwise(
        _parse_decimal(value).cast("bigint")
    )


def epoch_time(value: Column) -> Column:
    """Parse integer epoch seconds within the years 1 to 9999 to a timestamp; null for anything else."""
    seconds = whole_number(value)
    return F.when(
        seconds.between(*_EPOCH_RANGE) & (seconds == _parse_decimal(value)),
        F.timestamp_seconds(seconds),
    )


def parse_time(value: Column, pattern: str) -> Column:
    """Parse a valid UTC timestamp matching `pattern`, dropping fractional seconds; null for anything else."""
    return F.when(
        value.rlike(rf"^{pattern}\z"),
        F.substring_index(value, ".", 1).try_cast("timestamp"),
    )


def to_json_document(*fields: Column | str) -> Column:
    """Serialize the fields to a JSON object string, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _parse_decimal(value: Column) -> Column:
    return F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast(_DECIMAL_TYPE))
