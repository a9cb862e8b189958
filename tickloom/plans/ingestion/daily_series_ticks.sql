SELECT response_id, symbol, price, volume, try_strptime(key, '%Y-%m-%d') AS ts, 'Alpha Vantage' AS source
FROM {{series_entries: '$."Time Series (Daily)"'}}
WHERE lower(coalesce(timeframe, '')) IN ('daily', '')
  AND strftime(ts, '%Y-%m-%d') = key AND price IS NOT NULL AND volume IS NOT NULL
