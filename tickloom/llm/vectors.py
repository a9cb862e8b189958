"""Vector validation and matrix conversion helpers shared by the embedding operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.batches import flatten_lists


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null, empty or all zeros, and has no null, infinite or NaN components."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, fill_value: float, min_width: int = 0
) -> np.ndarray:
    """Convert flattened lists to matrix rows at least `min_width` wide. `fill_value` sets the padding and dtype."""
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max(initial=min_width)), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def vectors_to_matrix(
    vectors: pa.ListArray | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert valid vectors to the rows of a float64 matrix, right-padding shorter vectors with zeros."""
    return to_padded_matrix(*flatten_lists(vectors), 0.0, min_width)
