SELECT symbol, ts, source, max(tick_id) AS tick_id, last(price ORDER BY tick_id)::DOUBLE AS price,
       last(volume ORDER BY tick_id) AS volume, count(*) AS write_count
FROM {{ticks}}
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND source IS NOT NULL
GROUP BY symbol, ts, source
