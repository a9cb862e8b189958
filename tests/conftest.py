"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import time
import uuid
from pathlib import Path

import pytest

from tickloom import build_session
from tickloom.sources.store import Store
from tickloom.sources.topics import FolderBroker

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    # PySpark converts collected timestamps to the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[8]",
        "spark.driver.memory": "4g",
        # The optimising JIT compiler is not worth its overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Retain enough executions for the test that inspects every query's plan.
        "spark.sql.ui.retainedExecutions": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickloom-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def set_conf(spark):
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def jdbc_options():
    """Return JDBC options for a fresh in-memory Derby database embedded in the test JVM. No port is opened."""
    return {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))
