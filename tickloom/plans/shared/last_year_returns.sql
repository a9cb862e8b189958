SELECT symbol, bar_date, daily_return
FROM {{traded_bars}}
WHERE daily_return IS NOT NULL AND bar_date BETWEEN DATE '2023-03-30' AND DATE '2024-03-29'
