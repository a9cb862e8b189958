"""Quality filter learned from pairwise preferences with a Bradley-Terry model.

A document's *strength* is a weighted sum of its text features, and the log-odds that one document is preferred to
another equal the difference of their strengths. Pairs determine only the ranking, so the filter threshold is set
afterwards at a quantile of the strengths of the whole corpus.

Labels have a `doc_id` and a `quality` of 1 (good) or 0 (bad). Rows with a null or any other value are ignored,
duplicate labels count once, and a document with conflicting labels is treated as unlabelled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Batches,
    unflatten_lists,
    flatten_lists,
    select_id_and_text,
    map_batches,
    prepare_workers,
    spans_by_size,
    split_text_batches,
)
from tickloom.llm.text_features import FEATURE_COUNT, text_features
from tickloom.session import materialize

# Maximum number of preference pairs used to fit a ranker. Limits training memory to about 100 MB.
MAX_PAIRS = 10_000

_SLICE_BYTES = 512 << 10
# Quantiles are exact for strengths rounded down to this step and clamped to these log-odds.
_STRENGTH_STEP = 1 / 256
_STRENGTH_LIMIT = 128
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per text feature."""

    weights: tuple[float, ...]

    def strength(self, documents: DataFrame) -> Column:
        """Return the strength of each document's full text. Null text is treated as empty."""
        prepare_workers(documents.sparkSession)
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def text_strength(texts: pa.Array) -> pa.Array:
            spans = spans_by_size(texts, _SLICE_BYTES)
            return pa.array(
                np.concatenate(
                    [
                        (text_features(texts[a:b]) * weights).sum(axis=1)
                        for a, b in spans
                    ]
                )
            )

        return text_strength(documents["text"].cast("string"))


@dataclass(frozen=True)
class QualityCut:
    """A ranker and the strength `threshold` that rejects the fraction `dropped_share` of a corpus.

    `scores` has one row per corpus row: `doc_id`, `strength`, a `score` from 0 to 1, and `is_kept`.
    """

    ranker: Ranker
    threshold: float
    dropped_share: float
    scores: DataFrame

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the rows at or above the threshold, with all columns. Texts are rescored to avoid a shuffle."""
        return documents.filter(self.ranker.strength(documents) >= self.threshold)


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 0
) -> DataFrame:
    """Sample up to `max_pairs` distinct pairs of a good `winner_id` and a bad `loser_id`; none if a class is empty.

    Pairs are drawn from at most `max_pairs / 2` documents per class, selected by a hash of their ids.
    """
    labelled = _get_unambiguous_labels(labels).orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    )
    samples = [
        labelled.filter(F.col("is_good") == is_good).limit(max_pairs // 2).toArrow()
        for is_good in (True, False)
    ]
    rng = np.random.default_rng(seed)
    num_pairs = max_pairs if all(map(len, samples)) else 0
    pair_ids = [
        rng.permutation(np.resize(sample["doc_id"].to_numpy(), num_pairs))
        for sample in samples
    ]
    pairs = np.unique(np.column_stack(pair_ids), axis=0)
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": pairs[:, 0], "loser_id": pairs[:, 1]})
    )


def fit_ranker(
    documents: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-5,
) -> Ranker:
    """Fit a ranker by minimising the logistic loss on winner-minus-loser features of up to `max_pairs` sampled pairs.

    Pairs with a null or unknown id are ignored. If an id has several texts, one is selected deterministically by
    hash. With no valid pairs, all weights are zero.
    """
    sample = pairs.select(
        F.col("winner_id").cast("long"), F.col("loser_id").cast("long")
    ).dropna()
    sample = (
        sample.orderBy(F.xxhash64("winner_id", "loser_id")).limit(max_pairs).toArrow()
    )
    pair_ids = np.stack([sample["winner_id"].to_numpy(), sample["loser_id"].to_numpy()])
    ids, features = _collect_features(documents, np.unique(pair_ids))
    winners, losers = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    return Ranker(
        tuple(
            _minimise_logistic_loss(
                features[winners] - features[losers], l2_penalty
            ).tolist()
        )
    )


def cut_by_quantile(
    documents: DataFrame,
    ranker: Ranker,
    share_or_labels: float | DataFrame,
    keep_from: float = 0.5,
) -> QualityCut:
    """Score all documents and reject those below a strength quantile. Ties are kept or rejected together.

    `share_or_labels` is either the fraction to reject or labels used to select the best quantile. Scores are a
    logistic function of strength that equals `keep_from` at the threshold. Accordingly, with labels, keeping a bad
    document costs `keep_from` and rejecting a good one costs `1 - keep_from`. Without valid labels nothing is rejected.
    """
    strengths = materialize(
        documents.select(
            F.col("doc_id").cast("long"), ranker.strength(documents).alias("strength")
        )
    )
    bins, counts = _histogram(strengths)
    # Each quantile lies midway between two adjacent non-empty bins, or well outside the observed range.
    bounds = np.concatenate(
        [[bins.min(initial=0) - 2], bins, [bins.max(initial=0) + 2]]
    )
    quantiles = (bounds[:-1] + _STRENGTH_STEP + bounds[1:]) / 2
    dropped_shares = np.append(0, np.cumsum(counts)) / max(counts.sum(), 1)
    if isinstance(share_or_labels, DataFrame):
        labelled = strengths.join(_get_unambiguous_labels(share_or_labels), "doc_id")
        best_index = _best_quantile(quantiles, np.diff(bounds), labelled, keep_from)
    else:
        best_index = np.argmin(np.abs(dropped_shares - share_or_labels))
    threshold = float(quantiles[best_index])
    log_odds = F.col("strength") - threshold + math.log(keep_from / (1 - keep_from))
    scores = strengths.withColumns(
        {"score": 1 / (1 + F.exp(-log_odds)), "is_kept": F.col("strength") >= threshold}
    )
    return QualityCut(ranker, threshold, float(dropped_shares[best_index]), scores)


def learn_quality_cut(
    documents: DataFrame,
    labels: DataFrame,
    keep_from: float = 0.5,
    max_pairs: int = MAX_PAIRS,
) -> QualityCut:
    """Sample preference pairs, fit a ranker on them, and select the threshold that best matches the labels."""
    ranker = fit_ranker(
        documents, sample_preference_pairs(labels, max_pairs), max_pairs
    )
    return cut_by_quantile(documents, ranker, labels, keep_from)


def _get_unambiguous_labels(labels: DataFrame) -> DataFrame:
    quality = F.col("quality").cast("double")
    valid_by_doc = labels.filter(F.isnotnull("doc_id") & quality.isin(0, 1)).groupBy(
        F.col("doc_id").cast("long")
    )
    min_max = valid_by_doc.agg(F.min(quality), F.max(quality)).toDF(
        "doc_id", "lowest", "highest"
    )
    return min_max.filter(F.col("lowest") == F.col("highest")).select(
        "doc_id", (F.col("lowest") == 1).alias("is_good")
    )


def _collect_features(
    documents: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up a bounded set of ids and return those found, in ascending order, with their features."""

    def extract_features(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            features = text_features(batch["text"]).astype(np.float32)
            rows = unflatten_lists(
                features.ravel(), np.arange(len(batch) + 1) * FEATURE_COUNT
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": rows})

    requested_ids = documents.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    sample = select_id_and_text(documents).join(
        F.broadcast(requested_ids), "doc_id", "left_semi"
    )
    doc_features = map_batches(
        sample, extract_features, "doc_id long, features array<float>"
    )
    deduplicated = doc_features.groupBy("doc_id").agg(
        F.min_by("features", F.xxhash64("features")).alias("features")
    )
    collected = deduplicated.toArrow().sort_by("doc_id")
    return collected["doc_id"].to_numpy(), flatten_lists(collected["features"])[
        0
    ].reshape(-1, FEATURE_COUNT)


def _minimise_logistic_loss(diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the L2-regularised logistic loss using Newton's method with backtracking line search."""
    diffs, num_pairs = diffs.astype(np.float64), max(len(diffs), 1)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(diffs @ weights)).sum() / num_pairs
            + l2_penalty * (weights @ weights) / 2
        )

    weights = np.zeros(FEATURE_COUNT)
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = l2_penalty * weights - error_prob @ diffs / num_pairs
        hessian = (
            diffs.T * (error_prob * (1 - error_prob))
        ) @ diffs / num_pairs + l2_penalty * np.eye(FEATURE_COUNT)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _histogram(strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower bounds of the non-empty strength bins, in ascending order, and their row counts."""
    clamped = F.greatest(
        F.lit(-_STRENGTH_LIMIT), F.least(F.lit(_STRENGTH_LIMIT), "strength")
    )
    counts = (
        strengths.groupBy(F.floor(clamped / _STRENGTH_STEP).alias("level"))
        .count()
        .toArrow()
        .sort_by("level")
    )
    return counts["level"].to_numpy() * _STRENGTH_STEP, counts["count"].to_numpy()


def _best_quantile(
    quantiles: np.ndarray, gaps: np.ndarray, labelled: DataFrame, keep_from: float
) -> int:
    """Return the index of the quantile with the lowest misclassification cost, breaking ties by widest strength gap."""

    def count_rejected(condition: Column) -> np.ndarray:
        bins, counts = _histogram(labelled.filter(condition))
        return np.append(0, np.cumsum(counts))[np.searchsorted(bins, quantiles)]

    good_rejected = count_rejected(F.col("is_good"))
    bad_rejected = count_rejected(~F.col("is_good"))
    return (
        int(
            np.lexsort(
                (-gaps, (1 - keep_from) * good_rejected - keep_from * bad_rejected)
            )[0]
        )
        if bad_rejected[-1]
        else 0
    )
