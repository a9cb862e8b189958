"""Run a batch job, a streaming job or a predefined query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom import market
from tickloom.jobs import (
    bar_loads,
    exports,
    ingestion,
    profile_loads,
    quoting,
    tick_store,
)
from tickloom.operators.tick_stats import HOUR_KEY
from tickloom.operators.watchlists import Symbols, members, preset_watchlists
from tickloom.plans.catalog import discover_queries
from tickloom.plans.context import read_bars, read_profiles, read_quote_inputs
from tickloom.session import build_session
from tickloom.sources.databases import JdbcTable
from tickloom.sources.inputs import (
    TOPICS_FOLDER,
    find_data_folder,
    read_table,
    stream_table,
)
from tickloom.sources.store import Store
from tickloom.sources.tables import CORE_TABLES, HOURLY_LOG
from tickloom.sources.topics import Broker, FolderBroker, KafkaBroker
from tickloom.streaming import alerts, boards, hourly, sectors, sessions
from tickloom.streaming.runner import StreamRun

_TODAY = datetime.now(UTC).date()
_APPEND_TABLES = {spec.name: spec for spec in CORE_TABLES if not spec.key}

_STREAMS = {
    "ticks": hourly.consume_ticks,
    "hourly-partials": hourly.append_hourly_partials,
    "hourly-stats": hourly.keep_hourly_stats,
    "distinct-ticks": boards.keep_distinct_ticks,
    "live-quotes": boards.keep_live_quotes,
    "five-minute-bars": boards.keep_five_minute_bars,
    "vendor-spreads": boards.keep_vendor_spreads,
    "feed-sessions": sessions.keep_feed_sessions,
    "price-alerts": alerts.raise_price_alerts,
    "sector-activity": sectors.keep_sector_activity,
}

_OPTIONS = {
    "--data": {
        "nargs": "+",
        "default": ["."],
        "help": "folders of landed tables, or a store for its ticks, bars and topics; the first with a table counts",
    },
    "--store": {"required": True, "help": "root folder of the store"},
    "--output": {"required": True, "help": "folder to write to"},
    "--checkpoint": {
        "required": True,
        "help": "this stream's own folder on shared storage",
    },
    "--load": {
        "required": True,
        "help": "name of this unit of work, such as a date; repeating it doubles nothing",
    },
    "--kafka": {
        "help": "bootstrap servers; without them, topics are folders under the store"
    },
    "--jdbc-url": {"help": "relational database for some of the store's append tables"},
    "--jdbc-tables": {
        "nargs": "+",
        "choices": list(_APPEND_TABLES),
        "default": [HOURLY_LOG.name],
        "help": "which ones; by default the tick consumer's hourly rows",
    },
    "--jdbc-text-type": {
        "default": "TEXT",
        "help": "that database's type for text of any length",
    },
    "--symbols": {
        "type": lambda text: text.split(","),
        "help": "only these comma-separated symbols",
    },
    "--watchlist": {"help": "only the symbols on this list"},
    "--symbol": {"help": "the symbol for a query that is about one"},
    "--default-symbol": {
        "default": market.DEFAULT_SYMBOL,
        "help": "the symbol of a request that names none",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": _TODAY,
        "help": "last date to use; today by default",
    },
    "--through": {
        "type": date.fromisoformat,
        "default": _TODAY - timedelta(days=1),
        "help": "last finished day of fetches; yesterday by default",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "first day for a query over a range of days",
    },
    "--last-day": {"type": date.fromisoformat, "help": "last day of that range"},
    "--start": {
        "type": datetime.fromisoformat,
        "help": "earliest UTC time for a query over a range of times",
    },
    "--end": {"type": datetime.fromisoformat, "help": "latest time of that range"},
    "--source": {"help": "the vendor for a query that is about one"},
    "--days": {"type": int, "default": market.DEFAULT_FORECAST_DAYS},
    "--period": {"choices": market.PERIODS, "default": market.DEFAULT_PERIOD},
    "--interval": {"choices": market.BAR_INTERVALS, "default": market.DEFAULT_INTERVAL},
    "--intervals": {
        "nargs": "+",
        "choices": market.INTRADAY_INTERVALS,
        "default": market.INTRADAY_INTERVALS,
    },
    "--timeframe": {
        "help": "only the responses of this timeframe: daily, intraday or weekly"
    },
    "--topic": {"default": market.BACKFILL_TOPIC},
    "--every": {"default": StreamRun.every, "help": "time between batches"},
    "--once": {
        "action": "store_true",
        "help": "stop when all waiting messages are handled",
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most topic files in a batch; the rest wait",
    },
    "--messages-per-batch": {
        "type": int,
        "default": 100_000_000,
        "help": "the same for messages on Kafka",
    },
    "stream": {"choices": list(_STREAMS)},
    "query": {
        "choices": list(discover_queries()),
        "metavar": "QUERY",
        "help": "one of the names below",
    },
}


class Commands:
    """CLI subcommands. Each public method is a subcommand, and its docstring is used as the help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self._spark = spark
        self._args = args

    def setup(self) -> None:
        """Create the store's missing tables."""
        self._store().ensure_tables()

    def compact(self) -> None:
        """Compact each table's loads into a single load."""
        self._store().compact()

    def ingest_live(self) -> None:
        """Store and publish the landed live quotes."""
        responses = self._table("live_responses")
        ingestion.ingest_live(
            responses, self._store(), self._broker(), self._args.load, self._symbols()
        )

    def collect(self) -> None:
        """Incrementally ingest new responses from scheduled runs, and show the latest runs."""
        responses = stream_table(self._spark, self._args.data, "live_responses")
        runs = self._table("ingest_runs")
        store = self._store()
        ingestion.collect_on_schedule(
            responses,
            runs,
            self._watchlists(),
            store,
            self._broker(),
            self._args.checkpoint,
        ).awaitTermination()
        ingestion.ticks_per_run(store).orderBy("slot_start", ascending=False).show()

    def backfill(self) -> None:
        """Store and publish the landed history responses not processed by an earlier backfill."""
        responses = self._table("backfill_responses")
        args = self._args
        ingestion.backfill_symbols(
            responses,
            self._store(),
            self._broker(),
            args.load,
            self._symbols(),
            args.timeframe,
        )

    def import_ticks(self) -> None:
        """Append the landed tick store to the tick log."""
        tick_store.append_ticks(
            self._table("stored_ticks"), self._store(), self._args.load
        )

    def load_history(self) -> None:
        """Load bars from the landed history documents."""
        bar_loads.load_history(
            self._table("history_payloads"), self._store(), self._args.load
        )

    def load_bars(self) -> None:
        """Incrementally load unprocessed fetched bars, including late-arriving ones."""
        bar_loads.load_daily_bars(
            self._table("daily_bars"), self._store(), self._args.through
        )

    def repair_bars(self) -> None:
        """Backfill missing dates in the keyed bar table from the landed history responses."""
        bar_loads.repair_bars(
            self._table("backfill_responses"), self._store(), self._args.load
        )

    def load_profiles(self) -> None:
        """Store the landed company lookups."""
        profile_loads.load_profiles(
            self._table("company_responses"), self._store(), self._args.load
        )

    def rebuild_ticks(self) -> None:
        """Upsert the stored ticks into the keyed tick table."""
        tick_store.upsert_ticks(
            self._table("stored_ticks"), self._store(), self._args.load
        )

    def merge_ticks(self) -> None:
        """Merge the landed tick messages into the keyed tick table."""
        tick_store.merge_messages(
            self._table("tick_messages"), self._store(), self._args.load
        )

    def replay_ticks(self) -> None:
        """Publish the stored ticks to a topic."""
        ticks = self._table("stored_ticks")
        tick_store.publish_ticks(
            ticks, self._store(), self._broker(), self._args.topic, self._args.load
        )

    def build_hourly(self) -> None:
        """Compute and write hourly statistics for the stored ticks."""
        tick_store.build_hourly_stats(
            self._table("stored_ticks"), self._store(), self._args.load
        )

    def refresh_hourly(self) -> None:
        """Merge the backfill messages into the hourly statistics."""
        tick_store.refresh_hourly_stats(
            self._table("tick_messages"), self._store(), self._args.load
        )

    def update_hourly(self) -> None:
        """Update the hourly statistics from the store's tick log."""
        tick_store.update_hourly_stats_from_log(self._store())

    def answer_prices(self) -> None:
        """Compute and save quotes for the logged single-symbol requests."""
        inputs = read_quote_inputs(self._spark, self._args.data)
        quoting.process_price_requests(
            *inputs, self._store(), self._args.load, self._args.default_symbol
        )

    def answer_multi(self) -> None:
        """Compute and save quotes for the logged multi-symbol requests."""
        inputs = read_quote_inputs(self._spark, self._args.data)
        quoting.process_multi_symbol_requests(
            *inputs, self._watchlists(), self._store(), self._args.load
        )

    def answer_history(self) -> None:
        """Write a response document for every logged history request."""
        request_log = self._table("api_requests")
        args = self._args
        exports.export_history_responses(
            request_log, self._bars(), args.output, args.load, args.default_symbol
        )

    def answer_service(self) -> None:
        """Write a JSON response for every logged price, multi-symbol and company information request."""
        inputs = map(self._table, ("api_requests", "daily_bars", "company_responses"))
        args = self._args
        exports.export_service_responses(
            *inputs, self._watchlists(), args.output, args.load, args.default_symbol
        )

    def export_intraday(self) -> None:
        """Write each symbol's history documents at intraday intervals."""
        ticks = self._table("stored_ticks")
        args = self._args
        exports.export_intraday_history(
            ticks, args.as_of, args.output, args.load, args.period, args.intervals
        )

    def export_stored_history(self) -> None:
        """Write each symbol's full daily history from the store's bar log."""
        exports.export_stored_history(self._store(), self._args.output, self._args.load)

    def export_history(self) -> None:
        """Write each symbol's history document."""
        args = self._args
        exports.export_history(
            self._bars(), args.as_of, args.output, args.load, args.period, args.interval
        )

    def export_forecasts(self) -> None:
        """Write each symbol's forecast document."""
        exports.export_forecasts(
            self._bars(),
            self._args.as_of,
            self._args.output,
            self._args.load,
            self._args.days,
        )

    def export_snapshots(self) -> None:
        """Write each symbol's dashboard snapshot."""
        profiles = read_profiles(self._spark, self._args.data)
        args = self._args
        exports.export_snapshots(
            self._bars(), profiles, args.as_of, args.output, args.load, self._symbols()
        )

    def export_series(self) -> None:
        """Write each symbol's chart series."""
        exports.export_close_series(self._bars(), self._args.output, self._args.load)

    def stream(self) -> None:
        """Run a streaming job that consumes the live topic."""
        args = self._args
        job = _STREAMS[self._args.stream]
        if job is sectors.keep_sector_activity:
            job = partial(job, profiles=read_profiles(self._spark, args.data))
        run = StreamRun(args.checkpoint, None if args.once else args.every)
        broker = self._broker(
            args.files_per_batch, maxOffsetsPerTrigger=str(args.messages_per_batch)
        )
        job(
            broker.subscribe(market.LIVE_TOPIC), store=self._store(), run=run
        ).awaitTermination()

    def query(self) -> None:
        """Run a predefined query and write the result as Parquet."""
        query = discover_queries()[self._args.query]
        cli_args = vars(self._args).items()
        query_kwargs = {
            name: value
            for name, value in cli_args
            if value and name in inspect.signature(query).parameters
        }
        query(self._spark, self._args.data, **query_kwargs).write.parquet(
            self._args.output
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._args.data, name)

    def _bars(self) -> DataFrame:
        return read_bars(self._spark, self._args.data)

    def _store(self) -> Store:
        args, external_tables = self._args, {}
        for spec in map(_APPEND_TABLES.get, args.jdbc_tables if args.jdbc_url else ()):
            row_key = HOUR_KEY if spec is HOURLY_LOG else ["id"]
            external_tables[spec] = JdbcTable(
                self._spark, spec, {"url": args.jdbc_url}, row_key, args.jdbc_text_type
            )
        return Store(self._spark, args.store, external_tables)

    def _broker(
        self, files_per_batch: int | None = None, **kafka_options: str
    ) -> Broker:
        if self._args.kafka:
            return KafkaBroker(
                self._spark,
                self._args.kafka,
                f"{self._args.store}/receipts",
                kafka_options,
            )
        return FolderBroker(
            self._spark, f"{self._args.store}/{TOPICS_FOLDER}", files_per_batch
        )

    def _watchlists(self) -> DataFrame:
        has_table = find_data_folder(
            self._spark, self._args.data, "watchlists.parquet"
        ).exists("watchlists.parquet")
        return (
            self._table("watchlists") if has_table else preset_watchlists(self._spark)
        )

    def _symbols(self) -> Symbols:
        return (
            members(self._watchlists(), self._args.watchlist)
            if self._args.watchlist
            else self._args.symbols
        )


_COMMAND_OPTIONS: dict[Callable[[Commands], None], str] = {
    Commands.setup: "--store",
    Commands.compact: "--store",
    Commands.ingest_live: "--data --store --load --kafka --symbols --watchlist",
    Commands.collect: "--data --store --checkpoint --kafka",
    Commands.backfill: "--data --store --load --kafka --symbols --watchlist --timeframe",
    Commands.import_ticks: "--data --store --load",
    Commands.load_history: "--data --store --load",
    Commands.load_bars: "--data --store --through",
    Commands.repair_bars: "--data --store --load",
    Commands.load_profiles: "--data --store --load",
    Commands.rebuild_ticks: "--data --store --load",
    Commands.merge_ticks: "--data --store --load",
    Commands.replay_ticks: "--data --store --load --kafka --topic",
    Commands.build_hourly: "--data --store --load",
    Commands.refresh_hourly: "--data --store --load",
    Commands.update_hourly: "--store",
    Commands.answer_prices: "--data --store --load --default-symbol",
    Commands.answer_multi: "--data --store --load",
    Commands.answer_history: "--data --output --load --default-symbol",
    Commands.answer_service: "--data --output --load --default-symbol",
    Commands.export_intraday: "--data --output --load --as-of --period --intervals",
    Commands.export_stored_history: "--store --output --load",
    Commands.export_history: "--data --output --load --as-of --period --interval",
    Commands.export_forecasts: "--data --output --load --as-of --days",
    Commands.export_snapshots: "--data --output --load --as-of --symbols --watchlist",
    Commands.export_series: "--data --output --load",
    Commands.stream: "stream --data --store --checkpoint --kafka --every --once --files-per-batch --messages-per-batch",
    Commands.query: (
        "query --data --output --as-of --symbol --default-symbol --source --start --end --first-day --last-day"
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMAND_OPTIONS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.replace(
            "--store", "--store --jdbc-url --jdbc-tables --jdbc-text-type"
        ).split():
            subparser.add_argument(option, **_OPTIONS[option])
        if command is Commands.query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{query.__name__}\n    {query.__doc__}"
                for query in discover_queries().values()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    args.command(Commands(build_session(), args))
