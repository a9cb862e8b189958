SELECT symbol, date_trunc('hour', ts) AS window_start, avg(price) AS avg_price, max(price) AS max_price,
       min(price) AS min_price, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
FROM (
    SELECT symbol, ts, price::DOUBLE AS price, volume, false AS is_new FROM {{priced_ticks}} WHERE volume IS NOT NULL
    UNION ALL
    SELECT symbol, ts, price, volume, true FROM {{decode_ticks}} WHERE is_valid AND topic = 'historical-data'
)
GROUP BY ALL
