"""Load company lookups into the profile log and the current profiles table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.profiles import PROFILE_COLUMNS, parse_lookups
from tickloom.operators.validation import (
    PROFILE_CONSTRAINTS,
    get_valid_rows,
    validate_rows,
)
from tickloom.session import cached, run_concurrently
from tickloom.sources.store import Store
from tickloom.sources.tables import PROFILE_LOG, PROFILES, with_origin_columns


def load_profiles(responses: DataFrame, store: Store, load_name: str) -> None:
    """Store successful lookups and quarantine failed ones.

    Profiles that exceed the log's length limits are quarantined but still upserted into the current profiles table.
    """
    with cached(
        with_origin_columns(parse_lookups(responses), "response_id")
    ) as lookups:
        profiles = validate_rows(get_valid_rows(lookups), PROFILE_CONSTRAINTS)
        run_concurrently(
            store.spark,
            lambda: store.quarantine("failed_lookups", load_name, lookups),
            lambda: store.quarantine("refused_profiles", load_name, profiles),
            lambda: store[PROFILE_LOG].write(load_name, get_valid_rows(profiles)),
            lambda: store[PROFILES].write(load_name, profiles),
        )


def profile_load_report(store: Store) -> DataFrame:
    """Return each symbol's current profile with counts of the lookups appended to and rejected from the log."""
    appended = store[PROFILE_LOG].read().select("symbol", F.lit(True).alias("is_taken"))
    rejected = store.quarantined("refused_profiles").select(
        "symbol", F.lit(False).alias("is_taken")
    )
    counts = (
        appended.unionByName(rejected)
        .groupBy("symbol")
        .agg(
            F.count_if("is_taken").alias("appended_rows"),
            F.count_if(~F.col("is_taken")).alias("refused_rows"),
        )
    )
    current_profiles = (
        store[PROFILES]
        .read()
        .select("symbol", F.col("origin_id").alias("response_id"), *PROFILE_COLUMNS)
    )
    return current_profiles.join(counts, "symbol")
