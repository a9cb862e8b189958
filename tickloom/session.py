"""Required Spark session settings and helpers for caching, checkpointing and materializing DataFrames."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # All stored timestamps, trading dates and bucket boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of failing to parse the body.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split join partitions skewed by hot symbols at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce a small cached load so it writes a few files rather than one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile larger methods, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The default INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "tickloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a configured session. The master and resource sizing come from `spark-submit` or `settings`."""
    defaults = {
        "spark.ui.enabled": "false",
        # Capturing the Python call site of each column expression makes plan construction much slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Long-running streams rely on Spark cleaning up checkpoints that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A job with several sinks needs more generated classes than the default cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/work-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage. The result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared checkpoint folder as Parquet and read the result back.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning. Upstream shuffle
    files are cleaned up immediately, which iterative jobs rely on.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. All finish before any error is raised."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
