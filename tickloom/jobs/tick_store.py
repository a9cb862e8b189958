"""Tick store maintenance: import, compaction, merge, replay and hourly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.market import BACKFILL_TOPIC
from tickloom.operators.messages import TICK_COLUMNS, encode_ticks, decode_valid_ticks
from tickloom.operators.tick_stats import (
    HOUR_KEY,
    hourly_stats,
    merge_hourly,
    filter_not_null,
)
from tickloom.operators.validation import (
    TICK_KEY_CONSTRAINTS,
    COMPLETE_TICK_CONSTRAINTS,
    get_valid_rows,
    validate_rows,
)
from tickloom.session import cached, run_concurrently
from tickloom.sources.store import ParquetTable, Store
from tickloom.sources.tables import (
    HOURLY_STATS,
    LOGGED_HOURS,
    PROCESSED_MESSAGES,
    TICK_LOG,
    TICKS,
    TableSpec,
    with_origin_columns,
)
from tickloom.sources.topics import Broker


def append_ticks(ticks: DataFrame, store: Store, load_name: str) -> None:
    """Append ticks to the tick log as is, including duplicates and nulls. Requires a `tick_id` column."""
    store[TICK_LOG].write(load_name, with_origin_columns(ticks, "tick_id"))


def upsert_ticks(ticks: DataFrame, store: Store, load_name: str) -> None:
    """Upsert the latest version of each logged tick into the keyed table. Ticks with an incomplete key are quarantined."""
    validated_ticks = validate_rows(
        with_origin_columns(ticks, "tick_id"), TICK_KEY_CONSTRAINTS
    )
    run_concurrently(
        store.spark,
        lambda: store.quarantine("upsert_ticks", load_name, validated_ticks),
        lambda: store[TICKS].write(load_name, get_valid_rows(validated_ticks)),
    )


def merge_messages(messages: DataFrame, store: Store, load_name: str) -> None:
    """Decode messages from all topics and upsert the valid ticks into the keyed table."""
    store[TICKS].write(
        load_name, with_origin_columns(decode_valid_ticks(messages), "message_id")
    )


def publish_ticks(
    ticks: DataFrame, store: Store, broker: Broker, topic: str, load_name: str
) -> None:
    """Replay stored ticks to a topic, using `tick_id` as the message id. Incomplete ticks are quarantined."""
    validated_ticks = validate_rows(
        with_origin_columns(ticks, "tick_id"), COMPLETE_TICK_CONSTRAINTS
    )
    messages = encode_ticks(get_valid_rows(validated_ticks)).withColumn(
        "message_id", F.col("tick_id")
    )
    run_concurrently(
        store.spark,
        lambda: store.quarantine("publish_ticks", load_name, validated_ticks),
        lambda: broker.publish(topic, load_name, messages),
    )


def build_hourly_stats(ticks: DataFrame, store: Store, load_name: str) -> None:
    """Write hourly statistics for the stored ticks with a non-null price and volume."""
    store[HOURLY_STATS].write(
        load_name, hourly_stats(filter_not_null(ticks, "price", "volume"))
    )


def refresh_hourly_stats(messages: DataFrame, store: Store, load_name: str) -> None:
    """Incrementally update the hourly statistics from the backfill topic, writing only the affected hours.

    Messages are deduplicated against a ledger by message id and tick columns, so redelivered and out-of-order
    messages are safe. The ledger is written first, so any later refresh can resume an interrupted one.
    """
    ledger = store.in_folder(PROCESSED_MESSAGES)
    dedup_keys = ["message_id", *TICK_COLUMNS]
    with cached(
        decode_valid_ticks(messages, BACKFILL_TOPIC).select(*dedup_keys).distinct()
    ) as ticks:
        ledger.write(
            load_name, ticks.join(ledger.read(near=ticks), dedup_keys, "left_anti")
        )
    _apply_pending_loads(ledger, store.in_folder(HOURLY_STATS))


def update_hourly_stats_from_log(store: Store) -> None:
    """Update the hourly statistics of the store's tick log, one pending load at a time."""
    _apply_pending_loads(store.in_folder(TICK_LOG), store.in_folder(LOGGED_HOURS))


def upsert_hourly_stats(
    ticks: DataFrame, hourly_table: ParquetTable, load_name: str
) -> None:
    """Aggregate ticks with a non-null price and volume into a keyed hourly table, rewriting only the affected hours."""
    with cached(hourly_stats(filter_not_null(ticks, "price", "volume"))) as new_stats:
        existing_stats = (
            hourly_table.read(near=new_stats)
            .select(*new_stats.columns)
            .join(new_stats, list(HOUR_KEY), "left_semi")
        )
        hourly_table.write(
            load_name, merge_hourly(existing_stats.unionByName(new_stats))
        )


def get_load_actions(
    store: Store, spec: TableSpec, load_name: str, compare_columns: list[str]
) -> DataFrame:
    """Return each key in a table with its `compare_columns` and the `action` the latest load applied to it.

    The action is `kept` if the key is absent from the load, `inserted` if it is new to the table, and otherwise
    `unchanged` or `updated`. Call this before the next compaction, which discards superseded rows.
    """
    row_version = F.struct("load_number", F.struct(*compare_columns).alias("values"))
    is_current_load = F.col("load_name") == load_name
    after, before = (
        F.max(F.when(condition, row_version))["values"]
        for condition in (is_current_load, ~is_current_load)
    )
    action = (
        F.when(after.isNull(), "kept")
        .when(before.isNull(), "inserted")
        .when(before == after, "unchanged")
    )
    per_key = store.in_folder(spec).writes().groupBy(*spec.key)
    actions = per_key.agg(
        F.coalesce(after, before).alias("values"),
        action.otherwise("updated").alias("action"),
    )
    return actions.select(*spec.key, "values.*", "action")


def _apply_pending_loads(log_table: ParquetTable, hourly_table: ParquetTable) -> None:
    """Apply the log's pending loads to the hourly table, reusing their load names so each is applied exactly once."""
    applied_loads = set(hourly_table.load_names())
    for load_name in log_table.load_names():
        if load_name not in applied_loads:
            upsert_hourly_stats(log_table.read_load(load_name), hourly_table, load_name)
