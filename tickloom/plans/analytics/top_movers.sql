SELECT bar_date, if(change_percent > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY bar_date, side ORDER BY abs(change_percent) DESC, symbol))::INT AS place,
       symbol, close, change_percent
FROM (SELECT *, (close - open) / {{positive: open}} * 100 AS change_percent FROM {{current_bars}} WHERE close > 0)
WHERE change_percent <> 0
QUALIFY place <= 10
