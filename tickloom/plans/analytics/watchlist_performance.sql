SELECT *, 100 * product(1 + daily_return) OVER (PARTITION BY list_name ORDER BY bar_date) AS basket_value
FROM (
    SELECT list_name, bar_date, count(*) AS member_count, avg(daily_return) AS daily_return
    FROM {{traded_bars}} JOIN (SELECT DISTINCT * FROM watchlists) USING (symbol)
    WHERE daily_return IS NOT NULL
    GROUP BY list_name, bar_date
)
