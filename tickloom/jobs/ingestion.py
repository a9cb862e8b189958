"""Ingest landed vendor responses into the tick tables and publish the ticks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs.tick_store import get_load_actions
from tickloom.market import BACKFILL_TOPIC, LIVE_TOPIC
from tickloom.operators import feeds
from tickloom.operators.collection import run_slots
from tickloom.operators.messages import encode_ticks, entry_message_id
from tickloom.operators.relational import latest_per_key, join_dimension
from tickloom.operators.validation import get_valid_rows
from tickloom.operators.watchlists import Symbols, members, filter_by_symbols
from tickloom.session import cached, checkpoint_dataframe, run_concurrently
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    COLLECTED_RESPONSES,
    FINISHED_BACKFILLS,
    ORIGIN_COLUMNS,
    PROCESSED_BACKFILLS,
    TICK_LOG,
    TICKS,
    with_origin_input,
    with_origin_columns,
)
from tickloom.sources.topics import Broker
from tickloom.streaming.runner import StreamRun

logger = logging.getLogger(__name__)


def ingest_live(
    responses: DataFrame,
    store: Store,
    broker: Broker,
    load_name: str,
    symbols: Symbols = None,
) -> int:
    """Store and publish live quotes from both vendors, optionally filtered by symbol. Return the tick count."""
    with cached(feeds.parse_live_entries(responses)) as entries:
        ticks = filter_by_symbols(get_valid_rows(entries), symbols)
        return _ingest("live", load_name, entries, ticks, store, broker, LIVE_TOPIC)


def backfill_history(
    responses: DataFrame, store: Store, broker: Broker, load_name: str
) -> int:
    """Store history responses as ticks and publish them to the backfill topic. Return the tick count."""
    with cached(feeds.parse_backfill_entries(responses)) as entries:
        return _ingest(
            "backfill",
            load_name,
            entries,
            get_valid_rows(entries),
            store,
            broker,
            BACKFILL_TOPIC,
        )


def backfill_symbols(
    responses: DataFrame,
    store: Store,
    broker: Broker,
    load_name: str,
    symbols: Symbols = None,
    timeframe: str | None = None,
) -> int:
    """Backfill the unprocessed responses for the given symbols and timeframe.

    Each load records its responses before processing them, so any later call can resume an interrupted load.
    Return the tick count for `load_name`.
    """
    ledger = store.in_folder(PROCESSED_BACKFILLS)
    finished_backfills = store.in_folder(FINISHED_BACKFILLS)
    selected = filter_by_symbols(
        (
            responses
            if timeframe is None
            else feeds.filter_by_timeframe(responses, timeframe)
        ),
        symbols,
    )
    ledger.write(load_name, selected.join(ledger.read(), "response_id", "left_anti"))
    finished_loads = set(finished_backfills.load_names())
    for name in ledger.load_names():
        if name not in finished_loads:
            pending_responses = responses.join(
                ledger.read_load(name), "response_id", "left_semi"
            )
            tick_count = F.lit(
                backfill_history(pending_responses, store, broker, name)
            ).alias("tick_count")
            finished_backfills.write(
                name, store.spark.range(1, numPartitions=1).select(tick_count)
            )
    return finished_backfills.read_load(load_name).first().tick_count


def backfill_report(store: Store, load_name: str, symbols: DataFrame) -> DataFrame:
    """Return response, tick and key counts per symbol for the latest `backfill_symbols` load."""
    qualified_name = f"backfill.{load_name}"
    action = F.col("action")
    response_stats = (
        store.in_folder(PROCESSED_BACKFILLS)
        .read_load(load_name)
        .groupBy("symbol")
        .agg(F.count("*").alias("asked"))
    )
    tick_stats = (
        store.in_folder(TICK_LOG)
        .read_load(qualified_name)
        .groupBy("symbol")
        .agg(
            F.count_distinct("origin_id").alias("answered"),
            F.count("*").alias("tick_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    key_stats = (
        filter_by_symbols(
            get_load_actions(store, TICKS, qualified_name, ["price"]), symbols
        )
        .groupBy("symbol")
        .agg(
            F.count_if(action == "inserted").alias("inserted_keys"),
            F.count_if(action.isin("unchanged", "updated")).alias("replaced_keys"),
            F.count("*").alias("total_keys"),
        )
    )
    report = symbols.select("symbol").distinct()
    for stats in (response_stats, tick_stats, key_stats):
        report = report.join(stats, "symbol", "left")
    count_columns = F.col("asked").alias("response_count"), (
        F.col("asked") - F.col("answered")
    ).alias("empty_responses")
    return report.fillna(0).select(
        "symbol", *count_columns, *tick_stats.columns[2:], *key_stats.columns[1:]
    )


def unpack_intraday_series(
    responses: DataFrame, store: Store, load_name: str
) -> DataFrame:
    """Parse all five-minute series, quarantine invalid entries and return the valid ticks."""
    entries = checkpoint_dataframe(feeds.parse_intraday_entries(responses))
    store.quarantine(
        "intraday_series",
        load_name,
        with_origin_columns(entries, "response_id", "entry_index"),
    )
    return get_valid_rows(entries)


def store_and_publish_ticks(
    ticks: DataFrame, store: Store, broker: Broker, topic: str, load_name: str
) -> None:
    """Write ticks with origin columns to both tick tables, then publish them so no message precedes its stored tick.

    The three writes do not share a transaction. Each is idempotent per load, so a rerun completes any missed writes.
    Message ids are derived from the origin columns, which preserves tick order within each symbol.
    """
    run_concurrently(
        store.spark,
        lambda: store[TICK_LOG].write(load_name, ticks),
        lambda: store[TICKS].write(load_name, ticks),
    )
    broker.publish(
        topic,
        load_name,
        encode_ticks(ticks).withColumn(
            "message_id", entry_message_id(*map(F.col, ORIGIN_COLUMNS))
        ),
    )


def collect_on_schedule(
    responses: DataFrame,
    runs: DataFrame,
    watchlists: DataFrame,
    store: Store,
    broker: Broker,
    checkpoint: str,
) -> StreamingQuery:
    """Ingest responses from scheduled runs that have landed in the `responses` stream since the last call.

    Each run kind collects only the symbols on its watchlist. Redelivered responses are deduplicated against a
    ledger of response ids. Responses with an unknown run are quarantined rather than dropped.
    """
    ledger = store.in_folder(COLLECTED_RESPONSES)
    slots = run_slots(runs)
    watchlist_symbols = members(watchlists).select(
        F.col("list_name").alias("run_kind"), "symbol", F.lit(True).alias("is_listed")
    )
    is_scheduled = F.isnotnull("slot_start")
    is_unknown_run = F.isnull("run_kind")

    def ingest_batch(load_name: str, batch: DataFrame) -> None:
        # The ledger is written last, so any batch recorded there is fully processed.
        if ledger.has(load_name):
            return
        processed = ledger.read().filter(
            F.col("response_id") >= batch.agg(F.min("response_id")).scalar()
        )
        new_entries = join_dimension(
            feeds.parse_live_entries(batch),
            processed.select("response_id"),
            ["response_id"],
            "left_anti",
        )
        enriched_entries = (
            join_dimension(
                join_dimension(new_entries, slots, ["run_id"]),
                watchlist_symbols,
                ["run_kind", "symbol"],
            )
            .filter(is_scheduled | is_unknown_run)
            .withColumn(
                "reason",
                F.when(is_unknown_run, "unknown_run").otherwise(F.col("reason")),
            )
        )
        with cached(enriched_entries) as entries:
            _ingest(
                "scheduled",
                load_name,
                entries,
                get_valid_rows(entries).filter("is_listed"),
                store,
                broker,
                LIVE_TOPIC,
            )
            per_response = entries.filter(is_scheduled).groupBy(
                "response_id", "run_id", "run_kind", "slot_start"
            )
            tick_count = F.count_if(F.isnull("reason") & F.col("is_listed")).alias(
                "tick_count"
            )
            ledger.write(load_name, per_response.agg(tick_count))

    tables = [
        ledger,
        store[TICK_LOG],
        store[TICKS],
        store.quarantine_table("scheduled"),
    ]
    return StreamRun(checkpoint, every=None).for_each_batch(
        responses, ingest_batch, tables
    )


def ticks_per_run(store: Store) -> DataFrame:
    """Return the response and tick counts for each scheduled run."""
    per_run = (
        store[COLLECTED_RESPONSES].read().groupBy("run_id", "run_kind", "slot_start")
    )
    return per_run.agg(
        F.count("*").alias("response_count"), F.sum("tick_count").alias("tick_count")
    )


def ticks_per_slot(store: Store) -> DataFrame:
    """Return the tick count and latest tick from scheduled runs, per run kind, slot, symbol and vendor."""
    slots = (
        store[COLLECTED_RESPONSES]
        .read()
        .select(F.col("response_id").alias("origin_id"), "run_kind", "slot_start")
    )
    ticks = store[TICK_LOG].read().filter(F.col("load_name").startswith("scheduled."))
    keys = ["run_kind", "slot_start", "symbol", "source"]
    value_columns = ["price", "volume", "ts"]
    slot_ticks = join_dimension(ticks, slots, ["origin_id"], "inner").select(
        *keys, *value_columns, *ORIGIN_COLUMNS
    )
    return latest_per_key(
        slot_ticks, keys, ORIGIN_COLUMNS, F.count("*").alias("tick_count")
    ).select(*keys, "tick_count", *value_columns)


def _ingest(
    job_name: str,
    load_name: str,
    entries: DataFrame,
    ticks: DataFrame,
    store: Store,
    broker: Broker,
    topic: str,
) -> int:
    """Quarantine rejected entries, store and publish the ticks, and return the tick count.

    Jobs share the tick tables, so load names are prefixed with the job name.
    """
    # Each topic is fed by a single table of responses with its own ids, so the topic identifies the input.
    ticks_with_origin = with_origin_input(
        with_origin_columns(ticks, "response_id", "entry_index"), topic
    )
    tick_count, *_ = run_concurrently(
        store.spark,
        ticks.count,
        lambda: store.quarantine(
            job_name,
            load_name,
            with_origin_columns(entries, "response_id", "entry_index"),
        ),
        lambda: store_and_publish_ticks(
            ticks_with_origin, store, broker, topic, f"{job_name}.{load_name}"
        ),
    )
    logger.info("%s load %s collected %d ticks", job_name, load_name, tick_count)
    return tick_count
