SELECT symbol, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       avg(price)::DOUBLE AS avg_price, max(price)::DOUBLE AS max_price, min(price)::DOUBLE AS min_price,
       sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM {{ticks}}
WHERE symbol IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
