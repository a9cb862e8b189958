"""Company profiles: lookup parsing, the current profile per symbol, and profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import payloads
from tickloom.functions.payloads import SCALAR_TYPE, TEXT
from tickloom.operators.ordered import (
    find_consecutive_runs,
    sum_before,
    with_running_aggregates,
)
from tickloom.operators.relational import (
    with_columns_once,
    fan_out_responses,
    latest_per_key,
)
from tickloom.operators.requests import no_data_message, join_as_of
from tickloom.operators.validation import get_valid_rows
from tickloom.session import checkpoint_dataframe

# Map profile columns to the vendor's JSON keys.
TEXT_KEYS = {
    "name": "shortName",
    "sector": "sector",
    "industry": "industry",
    "country": "country",
    "website": "website",
    "description": "longBusinessSummary",
}
NUMBER_KEYS = {"market_cap": "marketCap", "employees": "fullTimeEmployees"}
PROFILE_COLUMNS = (*TEXT_KEYS, *NUMBER_KEYS)

LOOKUP_FIELDS = ", ".join(
    [f"{key} {TEXT}" for key in (*TEXT_KEYS.values(), "currency")]
    + [f"{key} {SCALAR_TYPE}" for key in (*NUMBER_KEYS.values(), "error")]
)


def parse_lookups(responses: DataFrame) -> DataFrame:
    """Parse each company lookup into a profile. Failed lookups get a `reason` and the raw body as `payload`.

    Missing text defaults to "" and missing numbers to 0. Only `currency` stays null, so quotes can apply a default.
    """
    doc = F.col("doc")
    reason = F.when(doc.isNull(), "malformed").when(
        doc["error"].isNotNull(), "vendor_error"
    )
    return with_columns_once(
        responses, doc=payloads.parse_object(F.col("body"), LOOKUP_FIELDS)
    ).select(
        "response_id",
        "symbol",
        "fetched_at",
        *(
            F.coalesce(payloads.text(doc[key]), F.lit("")).alias(name)
            for name, key in TEXT_KEYS.items()
        ),
        *(
            F.coalesce(payloads.whole_number(doc[key]), F.lit(0)).alias(name)
            for name, key in NUMBER_KEYS.items()
        ),
        payloads.text(doc["currency"]).alias("currency"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("body")).alias("payload"),
    )


def company_profiles(responses: DataFrame) -> DataFrame:
    """Return one profile per successful lookup."""
    return get_valid_rows(parse_lookups(responses))


def current_profiles(responses: DataFrame) -> DataFrame:
    """Return the profile from each symbol's latest successful lookup, ignoring later failures."""
    return latest_per_key(company_profiles(responses), ["symbol"], ["response_id"])


def profiles_as_of(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the profile that was current at the time of each request, or an `error` if none existed yet."""
    profiles = company_profiles(responses)
    # Run the as-of join on IDs only, then join the large text columns back in.
    matched = join_as_of(requests, profiles, F.col("response_id")).withColumnRenamed(
        "known", "response_id"
    )
    error = F.when(F.isnull("response_id"), no_data_message()).alias("error")
    enriched = fan_out_responses(
        checkpoint_dataframe(matched),
        profiles.select("response_id", *PROFILE_COLUMNS),
        ["response_id"],
    )
    return enriched.select(
        "request_id", "symbol", "response_id", *PROFILE_COLUMNS, error
    )


def profile_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's name, sector, industry and country.

    Lookups are ordered by fetch time, so late-arriving records are sequenced correctly.
    """
    order_cols = ["fetched_at", "response_id"]
    tracked_attributes = F.struct("name", "sector", "industry", "country").alias(
        "facts"
    )
    lookups = checkpoint_dataframe(
        company_profiles(responses).select("symbol", *order_cols, tracked_attributes)
    )
    versions = find_consecutive_runs(lookups, ["symbol"], order_cols, "facts").select(
        "*", "first.*"
    )
    return with_running_aggregates(
        versions, ["symbol"], order_cols, like=lookups, earlier=sum_before(F.lit(1))
    ).select(
        "symbol",
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version"),
        "facts.*",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        F.col("length").alias("lookup_count"),
    )
