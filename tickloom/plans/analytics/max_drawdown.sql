WITH falls AS MATERIALIZED (
    SELECT symbol, bar_date, adjusted_close,
           max(adjusted_close) OVER (PARTITION BY symbol ORDER BY bar_date) AS peak, 1 - adjusted_close / peak AS fall
    FROM {{traded_bars}}
), troughs AS (
    SELECT symbol, max(fall) AS deepest, min(bar_date) AS trough_date, arg_min(peak, bar_date) * (1 - 1e-12) AS target
    FROM (SELECT * FROM falls WHERE fall > 1e-12 QUALIFY fall >= max(fall) OVER (PARTITION BY symbol) * (1 - 1e-12))
    GROUP BY symbol
)
SELECT symbol, coalesce(deepest, 0) AS max_drawdown, min(bar_date) FILTER (adjusted_close >= target) AS peak_date,
       trough_date, min(bar_date) FILTER (adjusted_close >= target AND bar_date > trough_date) AS recovery_date
FROM falls LEFT JOIN troughs USING (symbol)
GROUP BY symbol, deepest, trough_date
