SELECT time_bucket(INTERVAL 30 SECOND, received_at) AS batch_start, symbol, date_trunc('hour', ts) AS window_start,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, sum(volume)::BIGINT AS total_volume,
       count(*) AS tick_count
FROM {{live_ticks}}
GROUP BY ALL
