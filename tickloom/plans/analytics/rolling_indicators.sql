SELECT symbol, bar_date,
       CASE WHEN count(*) OVER last_20 = 20 THEN avg(adjusted_close) OVER last_20 END AS sma_20,
       CASE WHEN count(*) OVER last_50 = 50 THEN avg(adjusted_close) OVER last_50 END AS sma_50,
       CASE WHEN count(*) OVER last_20 = 20 THEN stddev_samp(adjusted_close) OVER last_20 END AS stddev_20,
       max(adjusted_close) OVER last_52_weeks AS high_52w, min(adjusted_close) OVER last_52_weeks AS low_52w
FROM {{traded_bars}}
WINDOW last_20 AS (PARTITION BY symbol ORDER BY bar_date ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY symbol ORDER BY bar_date ROWS 49 PRECEDING),
       last_52_weeks AS (PARTITION BY symbol ORDER BY bar_date RANGE INTERVAL 363 DAY PRECEDING)
