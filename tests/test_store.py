"""Tests for tables, topics and databases: atomic loads, last-write-wins upserts, compaction and idempotency."""

from functools import partial
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    Stopped,
    parse_timestamp,
    count_scanned_files,
    make_df,
    physical_plan,
    collect_sorted_rows,
)
from tickloom.operators.tick_search import ticks_between
from tickloom.operators.tick_stats import HOUR_KEY, hourly_stats
from tickloom.session import get_checkpoint_folder, run_concurrently, new_temp_path
from tickloom.sources.databases import JdbcTable, KeyedConnectorTable
from tickloom.sources.loads import LoadFolder
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    HOURLY_LOG,
    QUOTE_LOG,
    RAW_TICKS,
    TICK_LOG,
    TICKS,
    with_origin_columns,
)
from tickloom.sources.topics import from_kafka_records, to_kafka_records


def make_ticks(spark, *ticks):
    """Build ticks with origin columns from (id, source, price) tuples, all with the same symbol and timestamp."""
    rows = [
        (tick_id, "AAA", price, 1, parse_timestamp("10:00"), source)
        for tick_id, source, price in ticks
    ]
    return with_origin_columns(make_df(spark, "stored_ticks", rows), "tick_id")


def test_log_table_appends_duplicates_and_keyed_table_upserts(spark, store):
    ticks = make_ticks(spark, (3, "one", None), (2, "two", 101), (1, "one", 100))
    for spec in (TICK_LOG, TICKS):
        store[spec].write("a", ticks)
    assert collect_sorted_rows(store[TICK_LOG].read(), "id", "price") == [
        ("a:1:0", 100),
        ("a:2:0", 101),
        ("a:3:0", None),
    ]
    assert collect_sorted_rows(store[TICKS].read(), "source", "price") == [
        ("one", None),
        ("two", 101),
    ]


@pytest.mark.parametrize(
    ("spec", "winner"),
    [(TICKS, 2), (RAW_TICKS, 1)],
    ids=["later load", "higher origin"],
)
def test_upsert_precedence_across_loads(spark, store, spec, winner):
    store[spec].write("z", make_ticks(spark, (9, "one", 1)))
    store[spec].write("a", make_ticks(spark, (5, "one", 2)))
    store[spec].write("z", make_ticks(spark, (9, "one", 1)))
    assert collect_sorted_rows(store[spec].read(), "price") == [(winner,)]


def test_concurrent_loads_are_all_committed(spark, store):
    writes = [
        partial(
            store[TICKS].write,
            f"load{n}",
            make_ticks(spark, (n, "one", n), (n, str(n), n)),
        )
        for n in range(4)
    ]
    run_concurrently(spark, *writes)
    assert collect_sorted_rows(store[TICKS].read(), "source", "write_count") == [
        ("0", 1),
        ("1", 1),
        ("2", 1),
        ("3", 1),
        ("one", 4),
    ]


def test_failed_or_uncommitted_write_is_invisible_and_retryable(spark, store, tmp_path):
    table = store[TICK_LOG]
    table.write("a", make_ticks(spark, (1, "one", 1)))
    second_load = make_ticks(spark, (2, "one", 2), (3, "one", 3))
    failing_expr = F.when(F.col("tick_id") == 3, F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.write("b", second_load.repartition(2).withColumn("volume", failing_expr))
    # Simulate a job killed mid-commit, which leaves data files without a _SUCCESS marker.
    table_dir = tmp_path / "store/append/stock_data"
    (table_dir / "000000007-b").mkdir()
    (table_dir / "_live/000000007-b").write_text("000000007-b")
    (table_dir / "000000007-b/part-0.parquet").write_bytes(
        next(table_dir.glob("*-a/*/*.parquet")).read_bytes()
    )
    assert collect_sorted_rows(table.read(), "price") == [(1,)]
    table.write("b", second_load)
    assert collect_sorted_rows(table.read(), "price") == [(1,), (2,), (3,)]


def test_compaction_preserves_rows_and_load_history(spark, store):
    loads = {
        "a": make_ticks(spark, (1, "one", 1), (2, "two", 2)),
        "b": make_ticks(spark, (3, "one", 3)),
    }
    for spec in (TICK_LOG, TICKS):
        for name, ticks in loads.items():
            store[spec].write(name, ticks)
    rows_before = {
        spec: collect_sorted_rows(store[spec].read()) for spec in (TICK_LOG, TICKS)
    }
    store.compact()
    for spec, rows in rows_before.items():
        store[spec].write("a", loads["a"])
        assert collect_sorted_rows(store[spec].read()) == rows
        assert all("compacted" in path for path in store[spec].read().inputFiles())
    store[TICKS].write("c", make_ticks(spark, (0, "two", 4)))
    assert collect_sorted_rows(store[TICKS].read(), "price") == [(3,), (4,)]
    assert store.in_folder(TICKS).load_names() == ["a", "b", "c"]
    assert collect_sorted_rows(store.in_folder(TICK_LOG).read_load("a"), "price") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("spec", [TICK_LOG, TICKS], ids=lambda spec: spec.form)
def test_load_committed_during_compaction_stays_readable(spark, store, tmp_path, spec):
    table = store.in_folder(spec)
    for index, name in enumerate(["a", "slow", "c"]):
        table.write(name, make_ticks(spark, (index, name, index)))
    success_marker = next(tmp_path.glob("store/*/stock_data/*-slow/_SUCCESS"))
    success_marker.unlink()
    table.compact()
    success_marker.touch()
    for _ in range(2):
        assert collect_sorted_rows(table.read(), "price") == [(0,), (1,), (2,)]
        table.compact()


def test_concurrent_or_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, store
):
    table = store.in_folder(TICK_LOG)
    original_write = LoadFolder.write
    table.write("a", make_ticks(spark, (1, "one", 1)))

    def write_after_competing_compaction(self, *args, **kwargs):
        with mock.patch.object(LoadFolder, "write", original_write):
            table.write("b", make_ticks(spark, (2, "one", 2)))
            table.compact()
        return original_write(self, *args, **kwargs)

    with mock.patch.object(LoadFolder, "write", write_after_competing_compaction):
        table.compact()
    table.write("c", make_ticks(spark, (3, "one", 3)))
    with mock.patch.object(LoadFolder, "retire", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        table.compact()
    for _ in range(2):
        assert collect_sorted_rows(table.read(), "price") == [(1,), (2,), (3,)]
        table.compact()


@pytest.mark.parametrize("spec", [TICK_LOG, TICKS], ids=lambda spec: spec.form)
def test_search_and_compaction_only_touch_relevant_month_partitions(spark, store, spec):
    def make_monthly_ticks(*months):
        rows = [
            (month, "AAA", month, 1, parse_timestamp(f"2024-0{month}-15"), "one")
            for month in months
        ]
        return with_origin_columns(make_df(spark, "stored_ticks", rows), "tick_id")

    table = store.in_folder(spec)
    table.write("a", make_monthly_ticks(1, 2, 3))
    table.compact()
    compacted_files = set(table.read().inputFiles())
    table.write("b", make_monthly_ticks(3, 4))
    result = ticks_between(
        table.read(),
        "AAA",
        parse_timestamp("2024-02-10"),
        parse_timestamp("2024-02-20"),
    )
    assert (
        collect_sorted_rows(result, "price"),
        count_scanned_files(result),
        count_scanned_files(table.read()),
    ) == ([(2,)], 1, 5)
    table.compact()
    unchanged_files = compacted_files.intersection(table.read().inputFiles())
    assert sorted(path.split("/")[-2] for path in unchanged_files) == [
        "in_month=2024-01-01",
        "in_month=2024-02-01",
    ]
    assert "Exchange" not in physical_plan(table.read())


def test_large_load_is_range_partitioned_by_symbol(spark, store, set_conf, monkeypatch):
    monkeypatch.setattr("tickloom.sources.store._FILE_BYTES", 0)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, f"S{n % 50}" if n % 3 else "HOT", 1, 1, parse_timestamp("10:00"), "one")
        for n in range(3000)
    ]
    store[TICK_LOG].write(
        "a", with_origin_columns(make_df(spark, "stored_ticks", rows), "tick_id")
    )
    symbol_files = (
        store[TICK_LOG].read().select("symbol", F.input_file_name()).distinct()
    )
    file_counts = dict(collect_sorted_rows(symbol_files.groupBy("symbol").count()))
    assert file_counts.pop("HOT") > 2 >= max(file_counts.values())


def test_repeated_setup_does_not_modify_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a [b] {c}"))
    store.ensure_tables()
    store[TICKS].write("a", make_ticks(spark, (1, "one", 1)))
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    store.ensure_tables()
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before
    assert collect_sorted_rows(store.inventory().filter("row_count > 0")) == [
        ("stock_data", "keyed", "symbol,ts,source", 1)
    ]


@pytest.mark.parametrize("name", ["", "../up", "a*", "compacted.1"])
def test_rejects_unsafe_load_names(spark, store, name):
    with pytest.raises(ValueError, match="name"):
        store[TICKS].write(name, make_ticks(spark))


def test_retry_completes_partial_jdbc_load_without_duplicates(spark, jdbc_options):
    table = JdbcTable(spark, HOURLY_LOG, jdbc_options, HOUR_KEY, "VARCHAR(60)")
    ticks = make_ticks(spark, (1, "one", 1), (2, "two", 2)).withColumn(
        "symbol", F.col("source")
    )
    table.write("a", hourly_stats(ticks.filter("price = 1")))
    for load in ("a", "a", "b"):
        table.write(load, hourly_stats(ticks))
    jdbc_df = (
        spark.read.format("jdbc")
        .options(**jdbc_options, dbtable=HOURLY_LOG.name)
        .load()
    )
    expected = [
        (load, symbol, parse_timestamp("10:00"), price)
        for load in "ab"
        for symbol, price in [("one", 1), ("two", 2)]
    ]
    assert collect_sorted_rows(jdbc_df, "load_name", *HOUR_KEY, "avg_price") == expected
    assert table.read().count() == 4


def test_setup_creates_jdbc_table_with_constraints_and_indexes(
    spark, jdbc_options, tmp_path
):
    table = JdbcTable(spark, QUOTE_LOG, jdbc_options, text_type="VARCHAR(60)")
    for _ in range(2):
        Store(spark, str(tmp_path), {QUOTE_LOG: table}).ensure_tables()
    assert table.read().isEmpty()
    catalog_options = {"query": "SELECT CONGLOMERATENAME FROM SYS.SYSCONGLOMERATES"}
    index_reader = spark.read.format("jdbc").options(**jdbc_options, **catalog_options)
    assert {("STOCK_PRICE_BY_SYMBOL",), ("STOCK_PRICE_BY_LOAD",)} < set(
        collect_sorted_rows(index_reader.load())
    )
    literal_columns = dict.fromkeys(
        ["price", "change", "change_percent"], F.lit(1.0)
    ) | {"currency": F.lit("USD")}
    hourly_df = spark.range(48).select(
        F.col("id").alias("n"), F.timestamp_seconds(F.col("id") * 3600).alias("ts")
    )
    quotes = with_origin_columns(hourly_df, "n").withColumns(literal_columns)
    table.write("a", quotes.withColumn("symbol", F.lit("AAA")))
    with pytest.raises(Exception, match="truncation"):
        table.write("b", quotes.withColumn("symbol", F.lit("ELEVENCHARS")))
    assert table.read().count() == 48
    assert "numPartitions=16" in physical_plan(table.read())


def test_keyed_connector_deduplicates_by_key_before_writing(spark, tmp_path):
    connector = KeyedConnectorTable(
        spark, TICKS, "parquet", {"path": str(tmp_path / "database")}
    )
    store = Store(spark, str(tmp_path / "store"), {TICKS: connector})
    store[TICKS].write("a", make_ticks(spark, (2, "one", 2), (1, "one", 1)))
    assert collect_sorted_rows(store[TICKS].read(), "price") == [(2,)]
    assert not (tmp_path / "store").exists()


def test_messages_round_trip_through_kafka_records(spark):
    messages = make_df(spark, "msg_key string, msg_value string", [("é", '{"a":1}')])
    binary_columns = {name: F.col(name).cast("binary") for name in ("key", "value")}
    sent = to_kafka_records(messages, "topic").withColumns(binary_columns)
    partition_offsets = F.stack(
        *map(F.lit, [3, 1, 2**40, 2, 2**40, 1, 2**40 + 1])
    ).alias("partition", "offset")
    received = from_kafka_records(
        sent.select(
            "*", partition_offsets, F.lit(parse_timestamp("10:00")).alias("timestamp")
        )
    ).collect()
    assert {row[1:] for row in received} == {
        ("topic", "é", '{"a":1}', parse_timestamp("10:00"))
    }
    assert received[0].message_id < received[1].message_id < received[2].message_id


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_temp_path(spark) != new_temp_path(spark)
    assert new_temp_path(spark).startswith(spark.sparkContext.getCheckpointDir())


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_folder(cluster_session)
