"""Tests for curriculum planning: per-source targets and the source mix in each training interval."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents
from tickloom.llm.curriculum import plan_curriculum, allocate_budget, training_order

CONSTANT_SCHEDULE = [(0, 1)]


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(6, [3, 1, 2, 0]), (60, [10, 20, 30, 0]), (999, [10, 100, 30, 0])],
)
def test_budget_above_source_capacity_is_redistributed(budget, targets):
    allocation = allocate_budget(
        budget,
        {"a": 3, "b": 1, None: 2, "d": 0},
        {"a": 10, "b": 100, None: 30, "d": 50},
    )
    assert list(allocation.values()) == pytest.approx(targets)


def test_source_mix_matches_schedule_in_each_training_interval(spark):
    rng = random.Random(11)
    schedules = {
        "fading": [(0, 2), (1, 0)],
        "late": [(0.5, 0), (0.5, 2)],
        None: CONSTANT_SCHEDULE,
    }
    rows = [
        (n, "word " * rng.randint(1, 9), rng.choice(list(schedules)))
        for n in range(3000)
    ]
    plans = [
        plan_curriculum(make_documents(spark, rows, num_partitions), schedules, 1.5)
        for num_partitions in (1, 5)
    ]
    assert collect_sorted_rows(
        plans[0], "document.doc_id", "positions"
    ) == collect_sorted_rows(plans[1], "document.doc_id", "positions")

    ordered = (
        training_order(plans[0])
        .select("document.text", "source", "position")
        .toArrow()
        .to_pandas()
        .fillna("none")
    )
    assert ordered["position"].is_monotonic_increasing
    by_quarter = (
        ordered["text"]
        .str.count(" ")
        .groupby([ordered["source"], ordered["position"] // 0.25])
    )
    word_counts = by_quarter.sum().unstack(fill_value=0)
    target = 1.5 * sum(text.count(" ") for _, text, _ in rows) / 3
    for source, sixteenths in {
        "fading": [7, 5, 3, 1],
        "late": [0, 0, 8, 8],
        "none": [4, 4, 4, 4],
    }.items():
        assert list(word_counts.loc[source]) == pytest.approx(
            [target * share / 16 for share in sixteenths], abs=9
        )


def test_duplicate_rows_are_spread_evenly_and_deterministically(spark):
    rows = [(n, "some words") for n in range(1, 2001)] + [(0, "some words")] * 1000
    plans = [
        plan_curriculum(
            make_documents(spark, rows, num_partitions), {"web": CONSTANT_SCHEDULE}
        )
        for num_partitions in (1, 5)
    ]
    first_run, second_run = (
        collect_sorted_rows(training_order(plan), "position", "document.doc_id")
        for plan in plans
    )
    assert first_run == second_run
    assert [position for position, _ in first_run] == pytest.approx(
        [(n + 0.5) / 3000 for n in range(3000)]
    )
    by_quarter = Counter(
        position // 0.25 for position, doc_id in first_run if doc_id == 0
    )
    assert list(by_quarter.values()) == pytest.approx([250] * 4, rel=0.2)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (3, "x", "unscheduled"),
        (4, "x y " * 50_000, "a"),
    ]
    documents = make_documents(spark, rows + [(None, "x", "a")] * 2)
    plan = plan_curriculum(
        documents,
        dict.fromkeys(["a", "b", "absent"], CONSTANT_SCHEDULE),
        budget_share=5,
    )
    assert collect_sorted_rows(
        plan, "document.doc_id", "size", "target", F.size("positions")
    ) == [
        *[(None, 1, 100_004, 2)] * 2,
        (1, 0, 100_004, 0),
        (2, 0, 0, 0),
        (3, 1, 0, 0),
        (4, 50_000, 100_004, 2),
    ]
    assert training_order(plan).select("document.*").columns == documents.columns
    assert plan_curriculum(documents.limit(0), {"a": CONSTANT_SCHEDULE}).isEmpty()


@pytest.mark.parametrize("schedule", [[], [(0.5, 1), (0.2, 1)], [(0, -1)], [(2, 1)]])
def test_rejects_invalid_schedules(spark, schedule):
    with pytest.raises(ValueError, match="schedule"):
        plan_curriculum(make_documents(spark, []), {"a": schedule})
