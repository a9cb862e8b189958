SELECT symbol, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, sum(volume)::BIGINT AS total_volume,
       count(*) AS tick_count
FROM {{live_ticks}}
WHERE received_at <= window_end + INTERVAL 10 MINUTE
GROUP BY ALL
