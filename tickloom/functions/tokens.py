"""Key lookups in small constant maps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_map(mapping: Mapping[str, object]) -> Column:
    """Convert a dictionary to a map column, which Spark constant-folds into a single literal."""
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.try_element_at(constant_map(mapping), key)
