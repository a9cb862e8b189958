SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start,
       last(price ORDER BY ts, message_id) FILTER (source = 'Alpha Vantage') AS alpha_price,
       last(price ORDER BY ts, message_id) FILTER (source = 'Yahoo Finance') AS yahoo_price,
       alpha_price - yahoo_price AS spread
FROM {{live_ticks}}
WHERE source IN ('Alpha Vantage', 'Yahoo Finance')
GROUP BY symbol, slot_start
