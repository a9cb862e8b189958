SELECT symbol, bar_date, close AS price, change, change_percent, coalesce(currency, 'USD') AS currency
FROM {{current_bars}} JOIN {{bar_changes}} USING (symbol, bar_date) LEFT JOIN {{current_profiles}} USING (symbol)
WHERE bar_date <= DATE '2024-03-29'
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY symbol)
