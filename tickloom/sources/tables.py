"""Schemas, keys and partitioning of the stored tables.

Most data is stored in two forms. The *append* form is an append-only log that retains duplicates. The *keyed*
form is upserted and holds one row per natural key. `origin_id` and `origin_index` record a row's lineage:
the response, document, request or message that it came from, and its position within it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.relational import latest_per_key

ORIGIN_COLUMNS = ("origin_id", "origin_index")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and key. The key is empty for append-only tables.

    On a key conflict the later load wins, unless `origin_wins` is set, in which case the higher `origin_id` wins
    and all rows must come from one numbered input. In a table with an `origin_input` column, the higher origin
    wins within each input, and the later load wins across inputs. Files are partitioned by the `dated_by` column
    truncated to `unit` (day or month). In a keyed table, that column must be part of the key.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    origin_wins: bool = False
    dated_by: str | None = None
    unit: str = "day"

    @property
    def form(self) -> str:
        """The table type: `append` or `keyed`."""
        return "keyed" if self.key else "append"

    @property
    def path(self) -> str:
        """The table's directory, relative to the store root."""
        return f"{self.form}/{self.name}"

    @property
    def partition(self) -> dict[str, Column]:
        """The partition column name, if any, mapped to its expression: the date truncated to day or month."""
        return (
            {f"in_{self.unit}": F.date_trunc(self.unit, self.dated_by).cast("date")}
            if self.dated_by
            else {}
        )

    def conform(self, load: str, df: DataFrame) -> DataFrame:
        """Prepare a load for storage: add audit columns, cast to the table schema and, if keyed, deduplicate."""
        schema = StructType.fromDDL(self.columns)
        audited_df = (
            with_audit_columns(df, load)
            if "id" in schema.names
            else df.withColumn("write_count", F.lit(1))
        )
        if "origin_input" not in df.columns:
            audited_df = audited_df.withColumn("origin_input", F.lit(load))
        typed_df = audited_df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in schema
            )
        )
        order_by = [name for name in ORIGIN_COLUMNS if name in schema.names]
        # Keyed tables without origin columns hold aggregates, which are already unique per key.
        deduplicated_df = (
            _deduplicate_by_key(typed_df, self.key, order_by)
            if self.key and order_by
            else typed_df
        )
        return deduplicated_df.withColumn("load_name", F.lit(load))

    def current_rows(self, df: DataFrame) -> DataFrame:
        """Return the current row for each key, given the rows of several loads of a keyed table."""
        # Including the partition column in the key lets partition filters be pushed down to the scan.
        key_columns = [*self.partition, *self.key]
        load_order = ["load_number", "load_name"]
        if self.origin_wins:
            return _deduplicate_by_key(df, key_columns, ["origin_id"])
        if "origin_input" in df.columns:
            # A key appears at most once per load, so there is no skew and both deduplications can share a shuffle.
            df = _deduplicate_by_key(
                df.repartition(*key_columns),
                [*key_columns, "origin_input"],
                [*ORIGIN_COLUMNS, *load_order],
            )
        return _deduplicate_by_key(df, key_columns, load_order)


def _deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. `write_count`, if present, is summed over all of the key's rows."""
    aggregates = (
        [F.sum("write_count").alias("total_writes")]
        if "write_count" in df.columns
        else []
    )
    latest_df = latest_per_key(df, key_columns, order_by, *aggregates)
    result_df = (
        latest_df.withColumn("write_count", F.col("total_writes"))
        if aggregates
        else latest_df
    )
    return result_df.select(*df.columns)


class Table(Protocol):
    """The table interface used by jobs, independent of the storage backend."""

    def create(self) -> None:
        """Create the table if it does not exist."""

    def write(self, load: str, df: DataFrame) -> None:
        """Append or upsert the rows, depending on the table type. Writes are idempotent per load name."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


def with_origin_columns(
    df: DataFrame, id_column: str, index_column: str | None = None
) -> DataFrame:
    """Add the origin columns from the source record's id and, if it yields several rows, each row's position."""
    index = F.lit(0) if index_column is None else F.col(index_column)
    return df.withColumns({"origin_id": F.col(id_column), "origin_index": index})


def with_origin_input(df: DataFrame, input_name: str) -> DataFrame:
    """Tag rows with the input that assigned their origin ids, so that its rows can be compared across loads."""
    return df.withColumn("origin_input", F.lit(input_name))


def with_audit_columns(df: DataFrame, load: str) -> DataFrame:
    """Add `created_at` and, unless already present, a unique `id` that is stable across reruns."""
    row_id = (
        F.col("id")
        if "id" in df.columns
        else F.concat_ws(":", F.lit(load), *ORIGIN_COLUMNS)
    )
    return df.withColumns({"id": row_id, "created_at": F.current_timestamp()})


_ORIGIN_ID_DDL = "origin_id bigint"
_INDEXED_ORIGIN_DDL = "origin_id bigint, origin_index int"
_MULTI_INPUT_ORIGIN_DDL = f"{_INDEXED_ORIGIN_DDL}, origin_input string"
_TICK_DDL = "symbol string, price double, volume bigint, ts timestamp, source string"
_TICK_KEY = ("symbol", "ts", "source")
_OHLCV_DDL = "open double, high double, low double, close double, volume bigint"
_QUOTE_DDL = f"symbol string, price double, change double, change_percent double, currency string, ts timestamp, {_ORIGIN_ID_DDL}"
_PROFILE_DDL = (
    "symbol string, name string, sector string, industry string, country string, website string, "
    f"description string, market_cap bigint, employees bigint, {_ORIGIN_ID_DDL}"
)
_HOURLY_STATS_DDL = (
    "symbol string, window_start timestamp, window_end timestamp, "
    "avg_price double, max_price double, min_price double, total_volume bigint, tick_count bigint, "
    "volume_overflow decimal(31,0)"
)
_HOURLY_STATS_KEY = ("symbol", "window_start")
_BAR_DDL = (
    f"symbol string, bar_date date, {_OHLCV_DDL}, stock_splits double, dividends double"
)


def _add_audit_ddl(columns_ddl: str) -> str:
    return f"id string, {columns_ddl}, created_at timestamp"


# A single backfill spans years, so backfilled tables are partitioned by month, and streaming tables by day.
TICK_LOG = TableSpec(
    "stock_data",
    f"id string, {_TICK_DDL}, {_INDEXED_ORIGIN_DDL}",
    dated_by="ts",
    unit="month",
)
TICKS = TableSpec(
    "stock_data",
    f"{_TICK_DDL}, {_MULTI_INPUT_ORIGIN_DDL}, write_count bigint",
    _TICK_KEY,
    dated_by="ts",
    unit="month",
)
BAR_LOG = TableSpec(
    "market_historical_data",
    _add_audit_ddl(
        f"{_BAR_DDL}, ts timestamp, bar_interval string, {_INDEXED_ORIGIN_DDL}"
    ),
)
BARS = TableSpec(
    "market_historical_data",
    f"symbol string, ts timestamp, {_OHLCV_DDL}, {_MULTI_INPUT_ORIGIN_DDL}",
    ("symbol", "ts"),
)
QUOTE_LOG = TableSpec("stock_price", _add_audit_ddl(_QUOTE_DDL))
QUOTES = TableSpec("stock_price", _QUOTE_DDL, ("symbol", "ts"), origin_wins=True)
MULTI_QUOTE_LOG = TableSpec("multiple_stock_prices", _add_audit_ddl(_QUOTE_DDL))
MULTI_QUOTES = TableSpec(
    "multiple_stock_prices", _QUOTE_DDL, ("symbol", "ts"), origin_wins=True
)
PROFILE_LOG = TableSpec("stock_info", _add_audit_ddl(_PROFILE_DDL))
PROFILES = TableSpec("stock_info", _PROFILE_DDL, ("symbol",), origin_wins=True)
RAW_TICKS = TableSpec(
    "raw_stock_data",
    f"{_TICK_DDL}, {_ORIGIN_ID_DDL}",
    _TICK_KEY,
    origin_wins=True,
    dated_by="ts",
)
HOURLY_LOG = TableSpec(
    "aggregated_stock_data", _HOURLY_STATS_DDL, dated_by="window_start"
)

# Tables created when a store is initialized.
CORE_TABLES = (
    TICK_LOG,
    TICKS,
    BAR_LOG,
    BARS,
    QUOTE_LOG,
    QUOTES,
    MULTI_QUOTE_LOG,
    MULTI_QUOTES,
    PROFILE_LOG,
    PROFILES,
    RAW_TICKS,
    HOURLY_LOG,
)

# Job-specific tables, created on first write.
COLLECTED_RESPONSES = TableSpec(
    "collected_responses",
    "response_id bigint, run_id bigint, run_kind string, slot_start timestamp, tick_count bigint",
)
BAR_LOADS = TableSpec(
    "bar_loads",
    "load_date date, appended_rows bigint, rejected_rows bigint, inserted_keys bigint, replaced_keys bigint",
)
PROCESSED_BARS = TableSpec(
    "taken_bars", f"bar_id bigint, load_date date, {_BAR_DDL}, reason string"
)
BAR_REPAIRS = TableSpec(
    "bar_repairs",
    f"symbol string, bar_date date, status string, response_id bigint, {_OHLCV_DDL}",
)
PROCESSED_BACKFILLS = TableSpec("taken_backfills", "response_id bigint, symbol string")
FINISHED_BACKFILLS = TableSpec("finished_backfills", "tick_count bigint")
PROCESSED_MESSAGES = TableSpec(
    "taken_messages", f"message_id bigint, {_TICK_DDL}", dated_by="ts", unit="month"
)
HOURLY_STATS = TableSpec(
    "hourly_stats",
    _HOURLY_STATS_DDL,
    _HOURLY_STATS_KEY,
    dated_by="window_start",
    unit="month",
)
LOGGED_HOURS = TableSpec(
    "logged_hours",
    _HOURLY_STATS_DDL,
    _HOURLY_STATS_KEY,
    dated_by="window_start",
    unit="month",
)
QUARANTINE = TableSpec(
    "quarantine",
    _add_audit_ddl(
        f"{_INDEXED_ORIGIN_DDL}, symbol string, reason string, payload string"
    ),
    dated_by="created_at",
)

HOURLY_PARTIALS = TableSpec(
    "hourly_partials",
    f"batch_start timestamp, {_HOURLY_STATS_DDL}",
    dated_by="batch_start",
)
LIVE_HOURLY_STATS = TableSpec(
    "live_hourly_stats", _HOURLY_STATS_DDL, _HOURLY_STATS_KEY, dated_by="window_start"
)
LATE_TICKS = TableSpec(
    "late_ticks",
    f"message_id bigint, received_at timestamp, {_TICK_DDL}",
    dated_by="received_at",
)
DISTINCT_TICKS = TableSpec(
    "distinct_ticks",
    "symbol string, source string, ts timestamp, price double, volume bigint",
    dated_by="ts",
)
LIVE_QUOTES = TableSpec(
    "live_quotes",
    "symbol string, ts timestamp, price double, source string, day_open double, change double, change_percent double",
    ("symbol",),
)
FIVE_MINUTE_BARS = TableSpec(
    "five_minute_bars",
    f"symbol string, bucket_start timestamp, {_OHLCV_DDL}, tick_count bigint",
    ("symbol", "bucket_start"),
    dated_by="bucket_start",
)
VENDOR_SPREADS = TableSpec(
    "vendor_spreads",
    "symbol string, slot_start timestamp, alpha_price double, yahoo_price double, spread double",
    ("symbol", "slot_start"),
    dated_by="slot_start",
)
FEED_SESSIONS = TableSpec(
    "feed_sessions",
    "symbol string, session_start timestamp, session_end timestamp, tick_count bigint, is_absorbed boolean",
    ("symbol", "session_start"),
    dated_by="session_start",
)
PRICE_ALERTS = TableSpec(
    "price_alerts",
    "message_id bigint, symbol string, source string, ts timestamp, "
    "price double, previous_price double, move_percent double",
    dated_by="ts",
)
FEED_POSITIONS = TableSpec(
    "feed_positions",
    "symbol string, source string, ts timestamp, price double",
    ("symbol", "source"),
)
SECTOR_ACTIVITY = TableSpec(
    "sector_activity",
    "sector string, window_start timestamp, tick_count bigint, symbol_count bigint, total_volume bigint",
    ("sector", "window_start"),
    dated_by="window_start",
)
