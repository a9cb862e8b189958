SELECT symbol, bar_date, coalesce(product({{positive: stock_splits}}) OVER later, 1) AS split_factor,
       close / split_factor AS adjusted_close, volume * split_factor AS adjusted_volume
FROM {{current_bars}}
WINDOW later AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
