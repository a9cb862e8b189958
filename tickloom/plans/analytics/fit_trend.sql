SELECT symbol, count(*) AS bar_count, max(bar_date) AS last_date,
       if(count(*) = 1, 0, regr_slope(close, step)) AS slope,
       if(count(*) = 1, max(close), regr_intercept(close, step)) AS intercept,
       CASE WHEN max(close) > min(close) THEN regr_r2(close, step) END AS r_squared
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS step
    FROM {{current_bars}}
    WHERE bar_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-29'
)
GROUP BY symbol
