"""Helpers for building small test inputs and inspecting results. All market data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.market import YAHOO_FINANCE
from tickloom.sources.inputs import SCHEMAS
from tickloom.sources.loads import LoadFolder

AS_OF = date(2024, 3, 29)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp. Time-only strings default to Friday 2024-01-05."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-05 {text}")


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_bars(
    spark: SparkSession, closes_by_symbol: dict[str, Sequence[float | None]]
) -> DataFrame:
    """Build current bars for consecutive dates ending on `AS_OF`. A close of None skips that date."""
    rows = [
        (
            symbol,
            AS_OF - timedelta(days=len(closes) - 1 - i),
            float(close),
            1000,
            0.0,
            0.0,
        )
        for symbol, closes in closes_by_symbol.items()
        for i, close in enumerate(closes)
        if close is not None
    ]
    schema = "symbol string, bar_date date, close double, volume bigint, stock_splits double, dividends double"
    return make_df(spark, schema, rows)


def tick_json(
    symbol: object,
    price: object,
    volume: object,
    timestamp: object,
    source: object = YAHOO_FINANCE,
) -> str:
    """Serialize a tick message as compact JSON."""
    fields = {
        "symbol": symbol,
        "price": price,
        "volume": volume,
        "timestamp": timestamp,
        "source": source,
    }
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if `df` has been collected, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plans_since(spark: SparkSession, start_time: float) -> list[str]:
    """Return the physical plans of all actions since `start_time`, including writes, checkpoints and streams."""
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    runs = (executions.apply(i) for i in range(executions.size()))
    return [
        run.physicalPlanDescription()
        for run in runs
        if run.submissionTime() >= start_time * 1000
    ]


def count_scanned_files(df: DataFrame) -> int:
    """Count the files that `df` scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return sum(
        leaves.apply(i).selectedPartitions().totalNumberOfFiles()
        for i in range(leaves.size())
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(folder_suffix: str, *, after_writing: bool = False) -> Iterator[None]:
    """Simulate a crash by raising `Stopped` when a job writes to a path ending in `folder_suffix`."""
    original_write = LoadFolder.write

    def failing_write(self, *args, **kwargs):
        if not self.folder.path.endswith(folder_suffix):
            return original_write(self, *args, **kwargs)
        if after_writing:
            original_write(self, *args, **kwargs)
        raise Stopped(folder_suffix)

    with mock.patch.object(LoadFolder, "write", failing_write):
        yield
