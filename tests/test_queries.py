"""Test every built-in query against its reference SQL on sample, edge-case and empty data."""

import time
from concurrent.futures import ThreadPoolExecutor, wait
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import EdgeCaseTables
from tests.builders import make_arrow_table, get_plans_since
from tests.comparison import assert_matches_reference_sql
from tickloom.operators.ordered import MIN_PART_ROWS_SETTING
from tickloom.plans.catalog import discover_queries
from tickloom.plans.sql import has_statement
from tickloom.sources.inputs import SCHEMAS

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_statement(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class QueryResult(NamedTuple):
    data_dir: str
    rows: pa.Table


def submit_selected_queries(request, spark, data_dir):
    """Submit the queries for all selected tests that use the calling fixture.

    Small jobs spend most of their time waiting, so they run concurrently.
    """

    def run_query(name):
        return QueryResult(str(data_dir), QUERIES[name](spark, str(data_dir)).toArrow())

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = {
        item.callspec.params["name"]
        for item in selected_tests
        if hasattr(item, "callspec")
    } or QUERIES
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name) for name in QUERIES if name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def start_time():
    return time.time()


@pytest.fixture(scope="module")
def on_samples(request, spark, data_root, start_time):
    yield from submit_selected_queries(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(seed=1).write(data_dir)
    # Treat keys with only a few rows as skewed, so the queries exercise the code paths for large datasets.
    session = spark.newSession()
    session.conf.set(MIN_PART_ROWS_SETTING, "3")
    yield from submit_selected_queries(request, session, data_dir)


@pytest.fixture(scope="module")
def on_no_data(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        (data_dir / f"{name}.parquet").mkdir()
        pq.write_table(
            make_arrow_table(name, []), data_dir / f"{name}.parquet" / "part.parquet"
        )
    yield from submit_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql_on_sample_data(on_samples, name):
    result = on_samples[name].result()
    assert_matches_reference_sql(result.rows, result.data_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_rows_on_sample_data(on_samples, name):
    assert on_samples[name].result().rows.num_rows > 0


def test_executed_plans_have_no_cross_joins_or_row_at_a_time_python_udfs(
    spark, on_samples, start_time
):
    wait(on_samples.values())
    plans = get_plans_since(spark, start_time)
    assert len(plans) >= len(on_samples)
    assert not [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql_on_edge_cases_with_skew_handling(
    on_awkward_data, name
):
    result = on_awkward_data[name].result()
    assert_matches_reference_sql(result.rows, result.data_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
def test_query_without_reference_sql_returns_rows_on_edge_cases(on_awkward_data, name):
    assert on_awkward_data[name].result().rows.num_rows > 0


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "store_setup_job"]
)
def test_query_returns_no_rows_for_empty_tables(on_no_data, name):
    assert on_no_data[name].result().rows.num_rows == 0
