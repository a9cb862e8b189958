WITH returns AS MATERIALIZED {{last_year_returns}}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       corr(a.daily_return, b.daily_return) AS correlation
FROM returns AS a JOIN returns AS b ON a.bar_date = b.bar_date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING common_days >= 40 AND isfinite(correlation) AND correlation >= 0.8
