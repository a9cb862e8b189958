WITH returns AS MATERIALIZED (
    SELECT symbol, bar_date, daily_return AS value,
           symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'indices') AS is_index
    FROM {{traded_bars}}
    WHERE daily_return IS NOT NULL
)
SELECT own.symbol, market.symbol AS index_symbol, count(*) AS pair_count,
       regr_slope(own.value, market.value) AS beta, regr_intercept(own.value, market.value) AS alpha,
       CASE WHEN max(own.value) > min(own.value) THEN corr(own.value, market.value) ** 2 END AS r_squared
FROM returns AS own JOIN returns AS market USING (bar_date)
WHERE market.is_index AND NOT own.is_index
GROUP BY own.symbol, market.symbol
HAVING count(*) >= 20 AND max(market.value) > min(market.value)
