SELECT symbol, price, volume, ts, source, message_id AS origin_id
FROM {{live_ticks}}
QUALIFY message_id = max(message_id) OVER (PARTITION BY symbol, ts, source)
