SELECT *,
       coalesce({{positive: stock_splits}}, 1) AS split,
       lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS previous_close,
       close * split / previous_close - 1 AS daily_return,
       close / coalesce(product(split) OVER later, 1) AS adjusted_close
FROM {{current_bars}}
WHERE close > 0
WINDOW later AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
