SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, first(price ORDER BY ts, message_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY ts, message_id) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM {{live_ticks}}
GROUP BY ALL
