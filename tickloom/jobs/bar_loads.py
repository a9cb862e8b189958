"""Load bars into the append and keyed bar tables from history documents or the fetch log.

The two tables are independent: the append table rejects bars that violate its constraints, while the keyed
table accepts every bar that has a key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import is_finite
from tickloom.operators.bar_quality import missing_bar_dates
from tickloom.operators.bars import ACTION_KEYS, PRICE_COLUMNS, parse_bar_records
from tickloom.operators.feeds import parse_backfill_bars
from tickloom.operators.relational import latest_per_key
from tickloom.operators.validation import (
    BAR_CONSTRAINTS,
    get_valid_rows,
    get_rejected_rows,
    validate_rows,
)
from tickloom.session import cached, checkpoint_dataframe, run_concurrently
from tickloom.sources.loads import LoadFolder
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    BAR_LOADS,
    BAR_LOG,
    BAR_REPAIRS,
    BARS,
    PROCESSED_BARS,
    with_origin_input,
    with_origin_columns,
)

_DAILY_LOAD_PREFIX = "daily."
_KEY_COLUMNS = ("symbol", "bar_date")
_COUNT_COLUMNS = ("appended_rows", "rejected_rows", "inserted_keys", "replaced_keys")


def load_history(documents: DataFrame, store: Store, load: str) -> DataFrame:
    """Store and return the dated records from history documents. Quarantine failed documents and rejected records."""
    load_name = f"history.{load}"
    parsed = checkpoint_dataframe(parse_bar_records(documents))
    records = validate_rows(
        with_origin_columns(parsed, "payload_id", "record_index"), BAR_CONSTRAINTS
    )
    run_concurrently(
        store.spark,
        lambda: store.quarantine("history", load, records),
        lambda: store[BAR_LOG].write(load_name, get_valid_rows(records)),
        lambda: store[BARS].write(
            load_name, with_origin_input(records.filter(F.isnotnull("ts")), "history")
        ),
    )
    return get_valid_rows(parsed)


def import_bars(fetched_bars: DataFrame, store: Store, load: str) -> None:
    """Upsert the latest fetch for each symbol and date into the keyed table, without validating its values."""
    store[BARS].write(
        load,
        with_origin_columns(fetched_bars, "bar_id").withColumn(
            "ts", F.col("bar_date").cast("timestamp")
        ),
    )


def validate_and_write_bars(
    fetched_bars: DataFrame, output: str, load: str
) -> DataFrame:
    """Write valid and rejected bars separately under `output`, then read back and return both with their `reason`."""
    spark = fetched_bars.sparkSession
    validated_bars = validate_rows(fetched_bars, BAR_CONSTRAINTS)
    valid_bars, rejected_bars = run_concurrently(
        spark,
        lambda: LoadFolder(spark, f"{output}/valid").export(
            load, get_valid_rows(validated_bars)
        ),
        lambda: LoadFolder(spark, f"{output}/rejected").export(
            load, get_rejected_rows(validated_bars)
        ),
    )
    return valid_bars.unionByName(rejected_bars, allowMissingColumns=True)


def load_daily_bars(
    fetched_bars: DataFrame, store: Store, through: date | None = None
) -> None:
    """Incrementally load unprocessed bars, optionally limited to those fetched on or before `through`.

    Bars are loaded in one batch, with the same result as applying each day's fetches in date order, even for
    late-arriving rows. Each batch records its input first, so an interrupted batch resumes with the same rows.
    """
    processed_table = store.in_folder(PROCESSED_BARS)
    load_log = store.in_folder(BAR_LOADS)
    load_names = processed_table.load_names()
    if load_names and not load_log.has(load_names[-1]):
        _apply_pass(store, load_names[-1])
    bars = validate_rows(fetched_bars, BAR_CONSTRAINTS).withColumn(
        "load_date", F.col("fetched_at").cast("date")
    )
    eligible_bars = (
        bars if through is None else bars.filter(F.col("load_date") <= through)
    )
    pending_bars = eligible_bars.join(processed_table.read(), "bar_id", "left_anti")
    if not pending_bars.isEmpty():
        load = f"{_DAILY_LOAD_PREFIX}{len(load_names) + 1}"
        processed_table.write(load, pending_bars)
        _apply_pass(store, load)


def bar_load_report(store: Store) -> DataFrame:
    """Return row and key counts per load date, with `total_keys` as the running total of keys daily loads inserted."""
    daily_counts = (
        store.in_folder(BAR_LOADS)
        .read()
        .groupBy("load_date")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_counts.withColumn(
        "total_keys", F.sum("inserted_keys").over(Window.orderBy("load_date"))
    )


def repair_bars(responses: DataFrame, store: Store, load: str) -> DataFrame:
    """Backfill missing trading dates in the keyed bar table from history responses, leaving usable bars unchanged.

    Each date is filled from the latest response that contains it. The outcome for every missing date (`status`
    filled or unfilled) is recorded first and returned; unfilled dates are what the next backfill should request.
    """
    repair_log = store.in_folder(BAR_REPAIRS)
    usable_keys = (
        store[BARS]
        .read()
        .filter(is_finite(F.col("close")))
        .select("symbol", F.to_date("ts").alias("bar_date"))
    )
    candidates = parse_backfill_bars(responses).select(
        *_KEY_COLUMNS, "response_id", "entry_index", *PRICE_COLUMNS, "volume"
    )
    latest_bars = latest_per_key(
        candidates, _KEY_COLUMNS, ["response_id", "entry_index"]
    )
    outcomes = missing_bar_dates(usable_keys.distinct()).join(
        latest_bars, list(_KEY_COLUMNS), "left"
    )
    repair_log.write(
        load,
        outcomes.withColumn(
            "status", F.when(F.isnull("close"), "unfilled").otherwise("filled")
        ),
    )
    saved_outcomes = repair_log.read_load(load).drop("load_name")
    filled_bars = saved_outcomes.filter(F.col("status") == "filled").withColumn(
        "ts", F.col("bar_date").cast("timestamp")
    )
    store[BARS].write(f"repair.{load}", with_origin_columns(filled_bars, "response_id"))
    return saved_outcomes


def _apply_pass(store: Store, load: str) -> None:
    """Write the rows recorded for the latest batch. The `BAR_LOADS` entry is written last, as the commit marker."""
    processed_table = store.in_folder(PROCESSED_BARS)
    bars = with_origin_columns(processed_table.read_load(load), "bar_id").drop(
        "load_name"
    )
    daily_columns = {
        "ts": F.col("bar_date").cast("timestamp"),
        "bar_interval": F.lit("1d"),
    }
    row_id = F.concat_ws(
        ":", F.concat(F.lit(_DAILY_LOAD_PREFIX), "load_date"), "bar_id"
    )
    log_rows = (
        get_valid_rows(bars)
        .withColumns(daily_columns | {"id": row_id})
        .fillna(0.0, list(ACTION_KEYS))
    )
    with cached(
        _aggregate_by_key_and_day(
            processed_table.read().join(bars, list(_KEY_COLUMNS), "left_semi"), load
        )
    ) as fetch_stats:
        upserts = fetch_stats.filter(
            F.col("is_last_day") & F.col("last.is_new")
        ).select(*_KEY_COLUMNS, "last.*")
        run_concurrently(
            store.spark,
            lambda: store.quarantine("daily_bars", load, bars),
            lambda: store[BAR_LOG].write(load, log_rows),
            lambda: store[BARS].write(
                load, with_origin_columns(upserts, "bar_id").withColumns(daily_columns)
            ),
        )
        store.in_folder(BAR_LOADS).write(load, _compute_count_deltas(fetch_stats))


def _aggregate_by_key_and_day(bars: DataFrame, load: str) -> DataFrame:
    """Count new rows and select the latest fetch per key and load date, flagging each key's first and last date."""
    is_new = F.col("load_name") == load
    load_date = F.col("load_date")
    key_window = Window.partitionBy(*_KEY_COLUMNS)
    fetch_stats = bars.groupBy(*_KEY_COLUMNS, load_date).agg(
        F.count_if(is_new & F.isnull("reason")).alias("appended"),
        F.count_if(is_new & F.isnotnull("reason")).alias("rejected"),
        F.bool_or(~is_new).alias("was_known"),
        F.max(
            F.struct("bar_id", is_new.alias("is_new"), *PRICE_COLUMNS, "volume")
        ).alias("last"),
    )
    return fetch_stats.withColumns(
        {
            "is_last_day": load_date == F.max(load_date).over(key_window),
            "is_first_day": load_date == F.min(load_date).over(key_window),
            "was_first_day": load_date.eqNullSafe(
                F.min(F.when(F.col("was_known"), load_date)).over(key_window)
            ),
        }
    )


def _compute_count_deltas(fetch_stats: DataFrame) -> DataFrame:
    """Compute a batch's count deltas per load date. A late-arriving row can turn a later insert into an update."""
    inserted = F.count_if("is_first_day") - F.count_if("was_first_day")
    replaced = F.count_if(~F.col("was_known")) - inserted
    deltas = fetch_stats.groupBy("load_date").agg(
        F.sum("appended"), F.sum("rejected"), inserted, replaced
    )
    return deltas.toDF("load_date", *_COUNT_COLUMNS)
