"""Cross-symbol performance metrics: top movers, sector performance, watchlist returns and market beta."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.display import text_or_default
from tickloom.functions.prices import is_positive, percent_change
from tickloom.operators.bars import date_ordered_window
from tickloom.operators.relational import join_dimension
from tickloom.operators.returns import daily_returns, filter_traded_bars
from tickloom.operators.watchlists import members, select_watchlist

_ALL_LABEL = "ALL"


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers since the open. Each task keeps its own top N before the shuffle."""
    change_percent = F.col("change_percent")
    rank_window = Window.partitionBy("bar_date", "side").orderBy(
        F.abs(change_percent).desc(), "symbol"
    )
    return (
        _compute_percent_changes(bars)
        .filter(change_percent != 0)
        .withColumn("side", F.when(change_percent > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("bar_date", "side", "place", "symbol", "close", change_percent)
    )


def sector_performance(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute daily breadth, average percent change and volume at the industry, sector and market levels."""
    group_cols = ("sector", "industry")
    aggregates = {
        "symbol_count": F.count("*"),
        "advancers": F.count_if(F.col("close") > F.col("open")),
        "decliners": F.count_if(F.col("close") < F.col("open")),
        "total_change_percent": F.sum("change_percent"),
        "total_volume": F.zeroifnull(F.sum("volume")),
    }
    # Pre-aggregate by industry so the rollup expands a few rows instead of every bar.
    industry_totals = (
        join_dimension(
            _compute_percent_changes(bars),
            profiles.select("symbol", *group_cols),
            ["symbol"],
        )
        .groupBy(
            "bar_date",
            *(text_or_default(F.col(name)).alias(name) for name in group_cols),
        )
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    grouping_sets = [("bar_date", *group_cols), ("bar_date", "sector"), ("bar_date",)]
    level = (
        F.when(F.isnull("sector"), "market")
        .when(F.isnull("industry"), "sector")
        .otherwise("industry")
    )
    return (
        industry_totals.groupingSets(grouping_sets, "bar_date", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
        .select(
            "bar_date",
            level.alias("level"),
            *(F.coalesce(name, F.lit(_ALL_LABEL)).alias(name) for name in group_cols),
            "symbol_count",
            "advancers",
            "decliners",
            (F.col("total_change_percent") / F.col("symbol_count")).alias(
                "avg_change_percent"
            ),
            "total_volume",
        )
    )


def watchlist_performance(
    bars: DataFrame, watchlists: DataFrame, start_value: float = 100.0
) -> DataFrame:
    """Compute each watchlist's daily return and value as an equal-weighted basket, rebalanced daily."""
    watchlist_bars = bars.join(watchlists, "symbol", "left_semi")
    cumulative_window = date_ordered_window("list_name").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        select_watchlist(daily_returns(watchlist_bars), watchlists)
        .groupBy("list_name", "bar_date")
        .agg(
            F.count("*").alias("member_count"),
            F.avg("daily_return").alias("daily_return"),
        )
        .withColumn(
            "basket_value",
            start_value * F.product(1 + F.col("daily_return")).over(cumulative_window),
        )
    )


def market_beta(
    bars: DataFrame,
    watchlists: DataFrame,
    index_list: str = "indices",
    min_pairs: int = 20,
) -> DataFrame:
    """Regress the daily returns of each symbol outside `index_list` on those of each index in it."""
    indices = members(watchlists, index_list)
    index_returns = daily_returns(bars.join(indices, "symbol", "left_semi")).select(
        "bar_date",
        F.col("symbol").alias("index_symbol"),
        F.col("daily_return").alias("index_return"),
    )
    symbol_returns = daily_returns(bars.join(indices, "symbol", "left_anti"))
    symbol_return = F.col("daily_return")
    index_return = F.col("index_return")
    beta = F.regr_slope(symbol_return, index_return)
    r_squared = F.try_divide(
        beta * beta * F.var_pop(index_return), F.var_pop(symbol_return)
    )
    return (
        join_dimension(symbol_returns, index_returns, ["bar_date"], "inner")
        .groupBy("symbol", "index_symbol")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(F.max(index_return) > F.min(index_return), beta).alias("beta"),
            (F.avg(symbol_return) - beta * F.avg(index_return)).alias("alpha"),
            F.when(F.max(symbol_return) > F.min(symbol_return), r_squared).alias(
                "r_squared"
            ),
        )
        .filter((F.col("pair_count") >= min_pairs) & F.isnotnull("beta"))
    )


def _compute_percent_changes(bars: DataFrame) -> DataFrame:
    """Filter to bars with a positive open and close, and add the open-to-close `change_percent`."""
    valid_bars = filter_traded_bars(bars).filter(is_positive(F.col("open")))
    return valid_bars.withColumn(
        "change_percent", percent_change(F.col("close"), F.col("open"))
    )
