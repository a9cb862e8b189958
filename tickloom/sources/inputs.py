"""Readers and explicit schemas for the landed input tables. Schemas are never inferred.

A data folder stores each table as `<name>.parquet`, either a single file or a folder of files. IDs follow
arrival order: a higher ID means a later write.

`data_dir` accepts one or more data folders; each table is read from the first that contains it. A store root
also works as a data folder, serving `stored_ticks`, `daily_bars` and `tick_messages` from its logs and topics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import BACKFILL_TOPIC, LIVE_TOPIC
from tickloom.session import configure
from tickloom.sources.files import Folder, count_row_groups
from tickloom.sources.loads import LoadFolder
from tickloom.sources.store import Store
from tickloom.sources.tables import BAR_LOG, TICK_LOG
from tickloom.sources.views import read_logged_bars, read_logged_ticks

TOPICS_FOLDER = "topics"

SCHEMAS = {
    "tick_messages": "message_id bigint, topic string, msg_key string, msg_value string, received_at timestamp",
    "stored_ticks": "tick_id bigint, symbol string, price decimal(18,4), volume bigint, ts timestamp, source string",
    "tick_lookups": "lookup_id bigint, symbol string, source string, start_ts timestamp, end_ts timestamp",
    "ingest_runs": "run_id bigint, run_kind string, started_at timestamp, symbols array<string>",
    "live_responses": (
        "response_id bigint, run_id bigint, source string, requested string, fetched_at timestamp, body string"
    ),
    "backfill_responses": "response_id bigint, symbol string, timeframe string, fetched_at timestamp, body string",
    "history_payloads": "payload_id bigint, symbol string, fetched_at timestamp, body string",
    "daily_bars": (
        "bar_id bigint, symbol string, bar_date date, open double, high double, low double, close double, "
        "volume bigint, stock_splits double, dividends double, fetched_at timestamp"
    ),
    "company_responses": "response_id bigint, symbol string, fetched_at timestamp, body string",
    "api_requests": (
        "request_id bigint, route string, requested_at timestamp, tickers string, period string, "
        "bar_interval string, forecast_days string"
    ),
    "watchlists": "list_name string, symbol string",
}

# Response bodies compress well, so even this many bytes on disk justify a separate task.
_BYTES_PER_PARSING_TASK = 256 << 10
# Larger tables have enough row groups to saturate a cluster, so repartitioning would only add shuffle cost.
_MAX_REPARTITION_BYTES = 4 << 30


def read_table(
    spark: SparkSession, data_dir: str | Sequence[str], name: str
) -> DataFrame:
    """Read an input table. This also applies the library's required settings to the session."""
    entry = f"{name}.parquet"
    store_entry, store_reader = _STORE_READERS.get(name, (entry, None))
    folder = find_data_folder(spark, data_dir, entry, store_entry)
    if not folder.exists(entry) and folder.exists(store_entry):
        return store_reader(spark, folder.path)
    df = configure(spark).read.schema(SCHEMAS[name]).parquet(folder.child(entry))
    return _repartition_for_parsing(df) if "body" in df.columns else df


def find_data_folder(
    spark: SparkSession, data_dir: str | Sequence[str], *entries: str
) -> Folder:
    """Return the first data folder containing any of the entries, falling back to the first folder."""
    folders = [
        Folder(spark, path)
        for path in (data_dir if isinstance(data_dir, list | tuple) else [data_dir])
    ]
    return next(
        (folder for folder in folders if any(map(folder.exists, entries))), folders[0]
    )


def stream_table(
    spark: SparkSession,
    data_dir: str | Sequence[str],
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up files as they land, oldest first."""
    entry = f"{name}.parquet"
    folder = find_data_folder(spark, data_dir, entry)
    # The file stream source rejects a single-file path but accepts a glob that matches only that file.
    path = folder.pattern(f"{{{entry}}}" if folder.is_file(entry) else entry)
    return stream_files(spark, path, SCHEMAS[name], files_per_batch)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under a path or glob as a stream."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return configure(spark).readStream.schema(schema).options(**options).parquet(path)


def _repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition input with few row groups, since parsing is otherwise limited to one task per row group."""
    spark = responses.sparkSession
    size_bytes = responses._jdf.queryExecution().analyzed().stats().sizeInBytes()
    num_partitions = min(
        size_bytes // _BYTES_PER_PARSING_TASK, spark.sparkContext.defaultParallelism
    )
    if num_partitions < 2 or size_bytes > _MAX_REPARTITION_BYTES:
        return responses
    files = responses.inputFiles()
    estimated_row_groups = len(files) * count_row_groups(spark, files[0])
    return (
        responses.repartition(num_partitions)
        if num_partitions > 2 * estimated_row_groups
        else responses
    )


def _read_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    live, backfill = (
        LoadFolder(spark, f"{root}/{TOPICS_FOLDER}/{topic}")
        for topic in (LIVE_TOPIC, BACKFILL_TOPIC)
    )
    return live.read(SCHEMAS["tick_messages"]).union(
        backfill.read(SCHEMAS["tick_messages"])
    )


# Input tables that a store can provide: table name -> (path within the store, reader taking the store root).
_STORE_READERS = {
    "stored_ticks": (
        TICK_LOG.path,
        lambda spark, root: read_logged_ticks(Store(spark, root)),
    ),
    "daily_bars": (
        BAR_LOG.path,
        lambda spark, root: read_logged_bars(Store(spark, root)),
    ),
    "tick_messages": (TOPICS_FOLDER, _read_topic_messages),
}
