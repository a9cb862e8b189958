WITH bars AS MATERIALIZED {{current_bars}},
months AS (
    SELECT origin.symbol, origin.bar_date AS origin_date, origin.close AS origin_close, past.close,
           row_number() OVER (PARTITION BY origin.symbol, origin.bar_date ORDER BY past.bar_date) - 1 AS step
    FROM bars AS origin
    JOIN bars AS past ON past.symbol = origin.symbol
     AND past.bar_date > origin.bar_date - INTERVAL 1 MONTH AND past.bar_date <= origin.bar_date
), lines AS (
    SELECT symbol, origin_date, origin_close, if(count(*) = 1, 0, regr_slope(close, step)) AS slope,
           avg(close) + slope * (max(step) - avg(step)) AS level
    FROM months
    GROUP BY symbol, origin_date, origin_close
), scored AS (
    SELECT lines.symbol, (bar_date - origin_date)::INT AS horizon, level + slope * horizon - close AS miss,
           origin_close - close AS naive_miss
    FROM lines JOIN bars ON bars.symbol = lines.symbol AND bar_date BETWEEN origin_date + 1 AND origin_date + 5
)
SELECT symbol, horizon, count(*) AS forecast_count, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(naive_miss)) AS naive_mae
FROM scored
GROUP BY ALL
