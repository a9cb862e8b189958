"""Predict whether the next daily return is positive with a logistic regression pooled across all symbols."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bars import date_ordered_window
from tickloom.operators.returns import daily_returns
from tickloom.session import checkpoint_dataframe

_NUM_LAGS = 5
# Returns pass through tanh at these two scales, which preserves their order but limits the influence of outliers.
_RETURN_SCALES = (0.01, 0.05)


def direction_classifier(bars: DataFrame, score_from: date) -> DataFrame:
    """Train on bars before `score_from` and score the rest, returning the label `went_up` and probability `p_up`.

    The features are the symbol's five previous returns, so there is no leakage from the current or later bars.
    """
    examples = checkpoint_dataframe(_build_labeled_features(bars))
    p_up = _fit_classifier(examples.filter(F.col("bar_date") < score_from))
    return examples.filter(F.col("bar_date") >= score_from).select(
        "symbol", "bar_date", "went_up", p_up.alias("p_up")
    )


def _build_labeled_features(bars: DataFrame) -> DataFrame:
    lagged_returns = [
        F.lag("daily_return", lag).over(date_ordered_window())
        for lag in range(1, _NUM_LAGS + 1)
    ]
    features = F.array(
        *(F.tanh(value / scale) for value in lagged_returns for scale in _RETURN_SCALES)
    )
    return (
        daily_returns(bars)
        .select(
            "symbol",
            "bar_date",
            (F.col("daily_return") > 0).alias("went_up"),
            features.alias("features"),
        )
        .filter(F.element_at("features", -1).isNotNull())
    )


def _fit_classifier(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over `features`."""
    positive_count, total_count = train_df.agg(
        F.count_if("went_up"), F.count("*")
    ).first()
    if positive_count in (0, total_count):
        # With fewer than two classes there is nothing to fit, so fall back to the Laplace-smoothed positive rate.
        return F.lit((positive_count + 1) / (total_count + 2))
    label = F.col("went_up").cast("double")
    features = array_to_vector(F.col("features"))
    labeled_df = train_df.select(label.alias("label"), features.alias("features"))
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(labeled_df)
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
