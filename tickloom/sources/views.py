"""Views of stored tables in the schemas of the landing tables, so that operators and queries can read either."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bars import aggregate_to_daily
from tickloom.operators.messages import TICK_COLUMNS
from tickloom.sources.store import Store
from tickloom.sources.tables import BAR_LOG, ORIGIN_COLUMNS, TICK_LOG


def read_logged_ticks(store: Store) -> DataFrame:
    """Read the tick log as `stored_ticks`, with a unique `tick_id` that sorts in arrival order within each input."""
    log_df = store[TICK_LOG].read()
    partition_columns = (name for name in TICK_LOG.partition if name in log_df.columns)
    return log_df.select(
        F.struct(*ORIGIN_COLUMNS, "load_name").alias("tick_id"),
        *TICK_COLUMNS,
        *partition_columns,
    )


def read_logged_bars(store: Store) -> DataFrame:
    """Read the bar log as `daily_bars`, with a `bar_id` that sorts in write order. Intraday records are rolled up."""
    ordering_columns = {
        "bar_id": F.struct("created_at", *ORIGIN_COLUMNS),
        "fetched_at": F.col("created_at"),
    }
    return aggregate_to_daily(store[BAR_LOG].read().withColumns(ordering_columns))
