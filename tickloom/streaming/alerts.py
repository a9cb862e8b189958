"""Alerts on sudden price moves within one vendor's feed of a symbol.

A stateful function would process a feed's entire micro-batch in one task. The comparison uses a running aggregate
instead, which splits skewed feeds across tasks, and a small keyed table persists each feed's state between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.messages import decode_live_ticks
from tickloom.operators.ordered import max_before, with_running_aggregates
from tickloom.session import cached
from tickloom.sources.store import Store
from tickloom.sources.tables import FEED_POSITIONS, PRICE_ALERTS
from tickloom.streaming.runner import StreamRun

_MIN_MESSAGE_ID = 1 - 2**63


def raise_price_alerts(
    messages: DataFrame, store: Store, run: StreamRun, max_move: float = 0.05
) -> StreamingQuery:
    """Append an alert for each eligible tick that moves by more than `max_move` from the previous one in its feed.

    A tick is eligible if its price is positive and it is newer than all that arrived before it, so duplicate and
    late ticks never trigger alerts. Each feed's messages must arrive in `message_id` order.
    """
    state_table = store.in_folder(FEED_POSITIONS)
    feed_key = FEED_POSITIONS.key
    # The maximum is the tick with the latest timestamp, with ties broken by earliest arrival.
    tick_order = F.struct("ts", -F.col("message_id"), "price")

    def write_batch(load: str, batch_df: DataFrame) -> None:
        # State is written last, so a load committed to the state table has been fully processed.
        if state_table.has(load):
            return
        state_df = (
            state_table.read()
            .drop("load_name")
            .withColumn("message_id", F.lit(_MIN_MESSAGE_ID))
        )
        with cached(state_df.unionByName(batch_df)) as ticks_df:
            with_previous_df = with_running_aggregates(
                ticks_df, feed_key, ["message_id"], previous=max_before(tick_order)
            )
            store[PRICE_ALERTS].write(
                load, _filter_price_jumps(with_previous_df, max_move)
            )
            latest_df = ticks_df.groupBy(*feed_key).agg(
                F.max(tick_order).alias("latest"), F.max("message_id").alias("last_id")
            )
            state_table.write(
                load,
                latest_df.filter(F.col("last_id") > _MIN_MESSAGE_ID).select(
                    *feed_key, "latest.*"
                ),
            )

    valid_ticks_df = (
        decode_live_ticks(messages)
        .filter(F.col("price") > 0)
        .select("message_id", *feed_key, "ts", "price")
    )
    return run.for_each_batch(
        valid_ticks_df, write_batch, [state_table, store[PRICE_ALERTS]]
    )


def _filter_price_jumps(df: DataFrame, max_move: float) -> DataFrame:
    ratio = F.col("price") / F.col("previous.price")
    is_jump = (F.col("ts") > F.col("previous.ts")) & ~ratio.between(
        1 - max_move, 1 + max_move
    )
    alert_columns = {
        "previous_price": F.col("previous.price"),
        "move_percent": (ratio - 1) * 100,
    }
    return df.filter(is_jump).withColumns(alert_columns)
