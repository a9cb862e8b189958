SELECT message_id, {{utc: received_at}} AS received_at, symbol, price, volume, ts, source
FROM {{decode_ticks}} JOIN tick_messages USING (message_id, topic)
WHERE is_valid AND topic = 'stock-data'
