SELECT symbol, bar_date, close - {{finite: open}} AS change, change / nullif(open, 0) * 100 AS change_percent,
       abs(change) AS abs_change, CASE WHEN change >= 0 THEN 'positive' WHEN change < 0 THEN 'negative' END AS direction
FROM {{current_bars}}
