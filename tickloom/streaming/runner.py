"""Helpers for running streaming queries with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import configure
from tickloom.sources.store import ParquetTable
from tickloom.sources.tables import Table

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_CHANGELOG_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and compaction settings for a streaming query.

    `checkpoint` is a dedicated directory on shared storage. `every` is the trigger interval; if None, the query
    processes all available data and stops. There is no watermark to drop late ticks, so windowed state grows with
    the result. A table is compacted once it has more than `fold_after` uncompacted loads.
    """

    checkpoint: str
    every: str | None = "30 seconds"
    fold_after: int = 15

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[str, DataFrame], None],
        tables: Sequence[Table],
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch's load name and new or updated rows, then compact `tables` as needed.

        The load name is stable across replays and differs between checkpoints. Compaction rewrites only the
        partitions that recent batches wrote to, so neither compaction nor batch cost grows with the stream's age.
        """
        conf = configure(df.sparkSession).conf
        # Unless a state store is already configured, use RocksDB to keep state on disk instead of the executor heap.
        if conf.get(_STATE_STORE_PROVIDER_CONF, None) is None:
            conf.set(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
            conf.set(_ROCKSDB_CHANGELOG_CONF, "true")

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(f"{query_id}.{batch_id}", batch_df)
            for table in tables:
                if isinstance(table, ParquetTable):
                    table.compact(max_loads=self.fold_after, max_pieces=self.fold_after)

        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        writer = df.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(handle_batch).start()

    def into_table(
        self,
        df: DataFrame,
        table: ParquetTable,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Apply `transform` to each micro-batch and write the result to the table."""

        def write_batch(load: str, batch_df: DataFrame) -> None:
            if table.has(load):
                # A replayed batch still has to be computed, or Spark would not commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.write(load, transform(batch_df))

        return self.for_each_batch(df, write_batch, [table])


def aggregate_with_new_flag(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by the keys, with `is_new` true only in the micro-batch in which a group first appears.

    Unlike streaming `dropDuplicates`, this uses partial aggregation to collapse duplicates before the shuffle.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *aggregates)
    )
