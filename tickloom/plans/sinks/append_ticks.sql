SELECT 'all:' || tick_id || ':0' AS id, symbol, price::DOUBLE AS price, volume, ts, source,
       tick_id AS origin_id, 0 AS origin_index
FROM {{ticks}}
