SELECT symbol, bar_date, bar_id, open, high, low, close, volume
FROM {{current_bars}}
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY symbol)
