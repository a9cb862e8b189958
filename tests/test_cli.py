"""End-to-end CLI tests, from ingesting raw responses to streaming bars and exporting files."""

import pytest

from tests.comparison import run_sql
from tickloom.cli import Commands, build_parser
from tickloom.plans.catalog import discover_queries
from tickloom.plans.sql import load_statement
from tickloom.sources import tables


@pytest.fixture
def run(spark, data_root, tmp_path):
    def run_command(line):
        placeholder_paths = {
            "DATA": data_root / "sf0.001",
            "STORE": tmp_path / "store",
            "OUT": tmp_path / "out",
        }
        args = build_parser().parse_args(
            [str(placeholder_paths.get(arg, arg)) for arg in line.split()]
        )
        args.command(Commands(spark, args))

    return run_command


def test_stream_consumes_ingested_ticks_from_topic(run, store, data_root):
    run("setup --store STORE")
    run("stream five-minute-bars --store STORE --checkpoint OUT --once")
    run("ingest-live --data DATA --store STORE --load a --watchlist scheduled")
    run("stream five-minute-bars --store STORE --checkpoint OUT --once")
    run("ingest-live --data DATA --store STORE --load b --symbols ^ZMKT,NOPE")
    run("stream five-minute-bars --store STORE --checkpoint OUT --once")
    run("compact --store STORE")
    symbol_filter = "symbol = '^ZMKT' OR symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'scheduled')"
    expected = run_sql(
        data_root / "sf0.001",
        f"SELECT * FROM ({load_statement('union_sources')}) WHERE {symbol_filter}",
    ).num_rows
    assert store[tables.TICK_LOG].read().count() == expected > 0
    assert (
        store[tables.FIVE_MINUTE_BARS].read().groupBy().sum("tick_count").first()[0]
        == expected
    )


def test_ingested_data_feeds_statistics_queries_and_exports(
    run, spark, store, tmp_path
):
    run("backfill --data DATA --store STORE --load a --symbols ZQORA")
    run("backfill --data DATA --store STORE --load b")
    run("refresh-hourly --data STORE --store STORE --load a")
    run("update-hourly --store STORE")
    ticks = store[tables.TICK_LOG].read()
    for hourly_table in (tables.HOURLY_STATS, tables.LOGGED_HOURS):
        assert (
            store[hourly_table].read().groupBy().sum("tick_count").first()[0]
            == ticks.count()
            > 0
        )
    run(f"query ticks_by_symbol --data STORE --output {tmp_path}/found")
    assert (
        spark.read.parquet(f"{tmp_path}/found").count()
        == ticks.filter("symbol = 'ZQORA'").count()
        > 0
    )

    run("load-history --data DATA --store STORE --load a")
    run("repair-bars --data DATA --store STORE --load a")
    run("export-stored-history --store STORE --output OUT --load history")
    run(
        "export-snapshots --data STORE DATA --output OUT --load snapshots --as-of 2024-03-29"
    )
    symbol_count = store[tables.BAR_LOG].read().select("symbol").distinct().count()
    assert spark.read.text(f"{tmp_path}/out/*-history").count() == symbol_count
    assert 0 < spark.read.parquet(f"{tmp_path}/out/*-snapshots").count() <= symbol_count


@pytest.mark.parametrize(
    ("line", "folder"),
    [
        ("collect --store STORE --checkpoint OUT", "store/append/collected_responses"),
        ("backfill --store STORE --load a", "store/topics/historical-data"),
        ("import-ticks --store STORE --load a", "store/append/stock_data"),
        ("answer-service --output OUT --load a", "out"),
        (
            "export-intraday --output OUT --load a --as-of 2024-03-29 --intervals 5m 1h",
            "out",
        ),
        ("load-history --store STORE --load a", "store/keyed/market_historical_data"),
        ("load-bars --store STORE --through 2024-03-20", "store/append/bar_loads"),
        ("load-profiles --store STORE --load a", "store/keyed/stock_info"),
        ("rebuild-ticks --store STORE --load a", "store/keyed/stock_data"),
        ("merge-ticks --store STORE --load a", "store/keyed/stock_data"),
        ("replay-ticks --store STORE --load a --topic again", "store/topics/again"),
        ("build-hourly --store STORE --load a", "store/keyed/hourly_stats"),
        ("refresh-hourly --store STORE --load a", "store/keyed/hourly_stats"),
        ("answer-prices --store STORE --load a", "store/append/stock_price"),
        ("answer-multi --store STORE --load a", "store/append/multiple_stock_prices"),
        ("answer-history --output OUT --load a", "out/documents"),
        (
            "export-history --output OUT --load a --as-of 2024-03-29 --period 1y --interval 1mo",
            "out",
        ),
        ("export-forecasts --output OUT --load a --as-of 2024-03-29 --days 2", "out"),
        (
            "export-snapshots --output OUT --load a --as-of 2024-03-29 --watchlist dashboard",
            "out",
        ),
        ("export-series --output OUT --load a", "out"),
    ],
)
def test_each_command_writes_its_output(run, tmp_path, line, folder):
    run(f"{line} --data DATA")
    assert any(path.stat().st_size for path in (tmp_path / folder).rglob("part-*"))


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__.strip()}" in help_text
        for name, query in discover_queries().items()
    )


def test_query_command_forwards_supported_arguments(run, spark, tmp_path):
    run("query fit_trend --data DATA --output OUT --as-of 2024-02-15")
    assert (
        str(
            spark.read.parquet(str(tmp_path / "out"))
            .agg({"last_date": "max"})
            .first()[0]
        )
        == "2024-02-15"
    )
