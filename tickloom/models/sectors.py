"""Multinomial naive Bayes that predicts sectors from company descriptions, using joins and aggregations.

The model is a table of word counts. Subtracting a company's own counts gives exactly the model trained
without that company, so every labelled row gets a leave-one-out prediction from a single fit.
Scoring joins each company's words to the per-sector counts, with no self-join between companies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.display import text_or_default
from tickloom.operators.relational import join_dimension
from tickloom.session import checkpoint_dataframe

_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"


def sector_from_description(profiles: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Return the `stated_sector` and leave-one-out `predicted_sector` for each company with a description."""
    companies = profiles.filter(F.col("description") != "").select(
        "symbol",
        text_or_default(F.col("sector"), None).alias("stated_sector"),
        "description",
    )
    word_counts = checkpoint_dataframe(_word_counts(companies))
    model = checkpoint_dataframe(
        word_counts.filter(F.isnotnull("stated_sector"))
        .groupBy("word", F.col("stated_sector").alias("sector"))
        .agg(F.sum("uses").alias("sector_uses"), F.sum("length").alias("sector_length"))
    )
    # Count over all descriptions so the vocabulary size does not depend on which companies are labelled.
    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()

    def leave_one_out(total_col: str, company_col: str) -> Column:
        return F.col(total_col) - F.when(
            F.col("sector") == F.col("stated_sector"), F.col(company_col)
        ).otherwise(0)

    frequency = leave_one_out("sector_uses", "uses")
    is_sentinel = F.col("word") == ""
    # The sentinel row gives a sector's base score, treating all words as unseen; each seen word adds an adjustment.
    base_score = F.log(frequency) - F.col("length") * F.log(
        leave_one_out("sector_length", "length") + smoothing * vocab_size
    )
    word_score = F.col("uses") * F.log1p(frequency / smoothing)
    scores = (
        join_dimension(word_counts, model, ["word"])
        .withColumns(
            {
                "start": F.when(is_sentinel, base_score),
                "gain": F.when(is_sentinel, 0.0).otherwise(word_score),
            }
        )
        .groupBy("symbol", "stated_sector", "sector")
        .agg((F.sum("start") + F.sum("gain")).alias("score"))
    )
    best_sector = F.max_by(
        "sector", F.when(F.isnotnull("score"), F.struct("score", "sector"))
    )
    return scores.groupBy("symbol", "stated_sector").agg(
        best_sector.alias("predicted_sector")
    )


def _word_counts(companies: DataFrame) -> DataFrame:
    """Return each company's word counts and its description `length` in words.

    An empty-string sentinel token is added once per company to derive each sector's company and word totals.
    """
    words = F.array_remove(F.split(F.lower("description"), _NON_WORD_PATTERN), "")
    return (
        companies.withColumn("words", words)
        .withColumn("length", F.array_size("words"))
        .select(
            "symbol",
            "stated_sector",
            "length",
            F.explode(F.array_append("words", "")).alias("word"),
        )
        .groupBy("symbol", "stated_sector", "length", "word")
        .agg(F.count("*").alias("uses"))
    )
