"""K-means segmentation of symbols by volatility and trading volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.returns import with_returns
from tickloom.session import checkpoint_dataframe

_FEATURE_COLUMNS = ("volatility", "log_volume")
_SEEDS = range(5)
_MAX_ITERATIONS = 300


def symbol_segments(
    bars: DataFrame, num_segments: int = 4, min_returns: int = 20
) -> DataFrame:
    """Return each symbol's `volatility`, `log_volume` and `segment`. Both features are standardised for clustering."""
    features = checkpoint_dataframe(
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            F.count("daily_return").alias("returns"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.log1p(F.avg(F.greatest("volume", F.lit(0)))).alias("log_volume"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )
    moments = (
        F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread")).alias(
            name
        )
        for name in _FEATURE_COLUMNS
    )
    stats = features.agg(
        F.count_distinct(*_FEATURE_COLUMNS).alias("distinct_points"), *moments
    ).first()
    if min(num_segments, stats.distinct_points) < 2:
        return features.withColumn("segment", F.lit(0))

    z_scores = (
        (F.col(name) - stats[name].mean) / (stats[name].spread or 1.0)
        for name in _FEATURE_COLUMNS
    )
    points = features.withColumn("features", array_to_vector(F.array(*z_scores)))
    return (
        _fit_kmeans(points, min(num_segments, stats.distinct_points))
        .transform(points)
        .drop("features")
    )


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with another seed in the rare case that a cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="segment"
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model
