WITH loaded AS (
    SELECT 1 AS turn, symbol, ts, price::DOUBLE AS price, volume FROM {{ticks}}
    UNION ALL SELECT 2, symbol, ts, price, volume FROM {{union_sources}}
    UNION ALL SELECT 3, symbol, ts, price, volume FROM {{backfill_by_timeframe}}
)
SELECT symbol, date_trunc('hour', ts) AS window_start, avg(price) AS avg_price, max(price) AS max_price,
       min(price) AS min_price, TRY_CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count,
       ['import', 'live', 'backfill'][max(turn)] AS last_load
FROM loaded
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
GROUP BY 1, 2
