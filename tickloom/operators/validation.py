"""Table constraints and row-level validation.

Parsers and validators never drop rows. They add a `reason` column, which is null for valid rows, so that a
job can store `get_valid_rows(df)` and quarantine `get_rejected_rows(df)` without losing any records.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import finite


@dataclass(frozen=True)
class Constraints:
    """Column constraints: maximum string lengths in code points, finite numbers and non-null values."""

    max_lengths: dict[str, int] = field(default_factory=dict)
    finite: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    def broken(self) -> Column:
        """Return the comma-separated names of the rules that a row violates, or null if the row is valid."""
        rules = (
            {
                f"{name}_too_long": F.length(name) > limit
                for name, limit in self.max_lengths.items()
            }
            | {f"missing_{name}": finite(F.col(name)).isNull() for name in self.finite}
            | {f"missing_{name}": F.isnull(name) for name in self.required}
        )
        violations = F.concat_ws(
            ",", *(F.when(is_violated, rule) for rule, is_violated in rules.items())
        )
        return F.when(reduce(operator.or_, rules.values()), violations)


TICK_KEY_CONSTRAINTS = Constraints(required=("symbol", "ts", "source"))
COMPLETE_TICK_CONSTRAINTS = Constraints(
    required=("symbol", "price", "volume", "ts", "source")
)
BAR_CONSTRAINTS = Constraints(
    {"symbol": 10}, finite=("open", "high", "low", "close"), required=("volume",)
)
QUOTE_CONSTRAINTS = Constraints(
    {"symbol": 10, "currency": 3},
    finite=("price", "change", "change_percent"),
    required=("currency", "ts"),
)
PROFILE_CONSTRAINTS = Constraints(
    {
        "symbol": 10,
        "name": 100,
        "sector": 100,
        "industry": 100,
        "country": 100,
        "website": 255,
    }
)


def validate_rows(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Set `reason` to each row's constraint violations, preserving any existing reason."""
    existing_reason = F.col("reason") if "reason" in df.columns else F.lit(None)
    return df.withColumn("reason", F.coalesce(existing_reason, constraints.broken()))


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the diagnostic `reason` and `payload` columns."""
    return df.filter(F.isnull("reason")).drop("reason", "payload")


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason."""
    return df.filter(F.isnotnull("reason"))
