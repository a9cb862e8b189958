SELECT response_id, try_strptime(key, '%Y-%m-%d %H:%M:%S') AS ts, symbol, price, volume, 'Alpha Vantage' AS source
FROM {{series_entries: '$."Time Series (5min)"'}}
WHERE strftime(ts, '%Y-%m-%d %H:%M:%S') = key AND price IS NOT NULL AND volume IS NOT NULL
