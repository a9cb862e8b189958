"""Mix data sources using weights that change over the course of training.

Training time is normalized to [0, 1]. A source's weight is its token sampling rate, so the integral of its schedule
determines its share of the budget, and the integral up to a given time is its cumulative demand. Each source's
documents are shuffled with a seed, and that order repeats every epoch. A document's *position* is the time at which
cumulative demand reaches the midpoint of its token range in that order. Sorting by position then produces the
scheduled mix in every training interval.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import hash_range, range_totals, salt_hot_keys, with_prefix_sum

# (time, weight) knots. Weights are linearly interpolated between knots and constant before the first and after the last.
Schedule = Sequence[tuple[float, float]]
Source = str | None

_SEGMENT_TYPE = pa.struct(
    dict.fromkeys(("time", "demand", "rate", "acceleration"), pa.float64())
)
_DEMAND_TYPE = pa.struct(
    {
        "scheduled": pa.string(),
        "target": pa.float64(),
        "stretches": pa.list_(_SEGMENT_TYPE),
    }
)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def row_fingerprint() -> Column:
    """Return a hash of a document's id and text."""
    return F.xxhash64("doc_id", "text")


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a budget by weight, redistributing any excess over a source's limit proportionally to the others."""
    targets = dict.fromkeys(weights, 0.0)
    # Sort by limit-to-weight ratio: once one source stays within its limit, all later ones do too.
    active_sources = sorted(
        (source for source in weights if weights[source] > 0),
        key=lambda s: limits[s] / weights[s],
    )
    remaining_weight = math.fsum(weights.values())
    for source in active_sources:
        targets[source] = min(
            float(limits[source]),
            budget * weights[source] / max(remaining_weight, weights[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def plan_curriculum(
    documents: DataFrame,
    schedules: Mapping[Source, Schedule],
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    *,
    size: Column | None = None,
    identity: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row as a `document` struct with its `source`, `size`, `source_size`, source `target` and `positions`.

    The budget is `budget_share` of the total size, measured in words unless `size` is given. Each source's target
    is capped at `max_epochs` times its size. Documents are sampled whole, once per position, so a source deviates
    from its target by at most half a document. The shuffle order is based on a hash of each row's `identity`
    (`row_fingerprint` by default), so results are deterministic regardless of partitioning.

    A null source is treated as a regular source and uses the schedule keyed by None. Documents from unscheduled
    sources, and those with a zero or null size, get no positions. Duplicate rows and rows without an id count as
    separate documents; heavily duplicated rows are salted to spread them across the shuffle order.
    """
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("source").cast("string"),
        size.alias("size"),
        F.xxhash64(
            F.lit(seed), "source", row_fingerprint() if identity is None else identity
        ).alias("draw"),
    )
    rows = salt_hot_keys(rows).withColumn("range", hash_range(rows, "draw"))
    totals = range_totals(rows, "source", F.col("size"))
    # Safe to broadcast: there is at most one row per schedule.
    demands = F.broadcast(
        _compute_source_demands(totals, schedules, budget_share, max_epochs)
    )
    return (
        with_prefix_sum(rows, totals, "source", F.col("size"), "draw", "size")
        .withColumnRenamed("group_total", "source_size")
        .join(demands, F.col("source").eqNullSafe(F.col("scheduled")), "left")
        .fillna(0.0, ["target"])
        .select(
            "document",
            "source",
            "size",
            "source_size",
            "target",
            _training_positions(max_epochs).alias("positions"),
        )
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per `document` and `epoch`, range-partitioned and sorted by `position`."""
    samples = plan.select(
        "document", "source", F.posexplode("positions").alias("epoch", "position")
    )
    return samples.orderBy("position", "source")


def _compute_source_demands(
    totals: DataFrame,
    schedules: Mapping[Source, Schedule],
    budget_share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each scheduled source's target and its piecewise quadratic cumulative demand."""
    is_scheduled = F.col("source").isin(
        [name for name in schedules if name is not None]
    ) | F.isnull("source")
    source_sizes = dict(
        totals.filter(is_scheduled).groupBy("source").sum("total").collect()
    )
    budget = budget_share * (totals.agg(F.sum("total")).first()[0] or 0)
    knots = {source: _pad_schedule(schedule) for source, schedule in schedules.items()}
    areas = {
        source: sum(_trapezoid_area(*segment) for segment in pairwise(source_knots))
        for source, source_knots in knots.items()
    }
    targets = allocate_budget(
        budget,
        areas,
        {source: max_epochs * source_sizes.get(source, 0) for source in schedules},
    )
    rows = [
        (name, target, _build_demand_segments(knots[name], target / areas[name]))
        for name, target in targets.items()
        if target
    ]
    return totals.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, _DEMAND_TYPE))
    )


def _pad_schedule(schedule: Schedule) -> Schedule:
    times = [0, *(time for time, _ in schedule), 1]
    weights = [weight for _, weight in schedule]
    if (
        times != sorted(times)
        or not weights
        or not all(0 <= weight < math.inf for weight in weights)
    ):
        raise ValueError(
            f"a schedule needs ascending times from 0 to 1 and weights from 0, not {schedule}"
        )
    return [(0.0, weights[0]), *schedule, (1.0, weights[-1])]


def _trapezoid_area(start: tuple[float, float], end: tuple[float, float]) -> float:
    return (end[0] - start[0]) * (start[1] + end[1]) / 2


def _build_demand_segments(
    knots: Schedule, scale: float
) -> list[tuple[float, float, float, float]]:
    """Return (start time, cumulative demand, rate, acceleration) for each segment with a nonzero area."""
    segments, cumulative_demand = [], 0.0
    for start, end in pairwise(knots):
        if area := _trapezoid_area(start, end):
            slope = (end[1] - start[1]) / (end[0] - start[0])
            segments.append(
                (float(start[0]), cumulative_demand, scale * start[1], scale * slope)
            )
            cumulative_demand += scale * area
    return segments


def _training_positions(max_epochs: float) -> Column:
    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    return F.transform(
        F.filter(
            midpoints,
            lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0),
        ),
        _invert_cumulative_demand,
    )


def _invert_cumulative_demand(demand: Column) -> Column:
    """Return the time at which cumulative demand reaches `demand`.

    This form of the quadratic formula also holds for a constant rate.
    """
    segment = F.element_at(
        F.filter("stretches", lambda segment: segment["demand"] < demand), -1
    )
    remaining_demand = demand - segment["demand"]
    rate = segment["rate"]
    final_rate = F.sqrt(
        F.greatest(
            rate * rate + 2 * segment["acceleration"] * remaining_demand, F.lit(0.0)
        )
    )
    return segment["time"] + 2 * remaining_demand / (rate + final_rate)
