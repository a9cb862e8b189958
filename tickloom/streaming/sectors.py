"""Live activity per sector over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.display import text_or_default
from tickloom.functions.prices import total_volume
from tickloom.operators.messages import decode_live_ticks
from tickloom.session import cached, checkpoint_dataframe
from tickloom.sources.store import Store
from tickloom.sources.tables import SECTOR_ACTIVITY
from tickloom.streaming.runner import StreamRun, aggregate_with_new_flag

_ROW_OVERHEAD_BYTES = 64
_NUM_SALT_BUCKETS = 64


def keep_sector_activity(
    messages: DataFrame,
    profiles: DataFrame,
    store: Store,
    run: StreamRun,
    max_broadcast_bytes: int = 256 << 20,
) -> StreamingQuery:
    """Maintain tick count, distinct symbol count and volume per sector in one-hour windows sliding every 15 minutes.

    Streaming aggregations do not support distinct counts, so each window has one state row for the sector's totals
    and one per symbol. A symbol's first occurrence increments the stored count. Profiles are read once, at startup.
    """
    table = store.in_folder(SECTOR_ACTIVITY)
    is_total = F.isnull("symbol")
    ticks_df = _with_sector(decode_live_ticks(messages), profiles, max_broadcast_bytes)
    updates_df = aggregate_with_new_flag(
        ticks_df.withColumn("symbol", F.explode(F.array("symbol", F.lit(None)))),
        ["sector", F.window("ts", "1 hour", "15 minutes"), "symbol"],
        F.count("*").alias("ticks"),
        total_volume(F.col("volume")).alias("volume"),
    ).filter(is_total | F.col("is_new"))

    def write_batch(load: str, batch_df: DataFrame) -> None:
        aggregated_df = batch_df.groupBy(
            "sector", F.col("window.start").alias("window_start")
        ).agg(
            F.max(F.when(is_total, F.col("ticks"))).alias("tick_count"),
            F.max(F.when(is_total, F.col("volume"))).alias("total_volume"),
            F.count("symbol").alias("new_symbols"),
        )
        with cached(aggregated_df) as windows_df:
            stored_counts_df = table.read(near=windows_df).select(
                *SECTOR_ACTIVITY.key, "symbol_count"
            )
            joined_df = windows_df.join(
                stored_counts_df, list(SECTOR_ACTIVITY.key), "left"
            )
            table.write(
                load,
                joined_df.withColumn(
                    "symbol_count", F.zeroifnull("symbol_count") + F.col("new_symbols")
                ),
            )

    return run.for_each_batch(updates_df, write_batch, [table])


def _with_sector(
    ticks_df: DataFrame, profiles: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Add `sector`. Stateful streams run without AQE, so skewed symbols are handled by a broadcast or salted join."""
    sectors_df = checkpoint_dataframe(profiles.select("symbol", "sector"))
    estimated_bytes = sectors_df.agg(
        F.sum(F.octet_length("symbol") + F.octet_length("sector") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        joined_df = ticks_df.join(F.broadcast(sectors_df), "symbol", "left")
    else:
        replicated_sectors_df = sectors_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
        )
        salted_ticks_df = ticks_df.withColumn(
            "salt", F.pmod(F.hash("message_id"), F.lit(_NUM_SALT_BUCKETS))
        )
        joined_df = salted_ticks_df.join(
            replicated_sectors_df, ["symbol", "salt"], "left"
        )
    return joined_df.withColumn("sector", text_or_default(F.col("sector")))
