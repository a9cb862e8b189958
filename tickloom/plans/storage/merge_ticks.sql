WITH existing AS (
    SELECT symbol, date_trunc('second', ts) AS ts, source, true AS is_present,
           last(price ORDER BY tick_id)::DOUBLE AS price, last(volume ORDER BY tick_id) AS volume
    FROM {{ticks}}
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND source IS NOT NULL
    GROUP BY 1, 2, 3
), incoming AS (
    SELECT symbol, ts, source, last(price ORDER BY message_id) AS price, last(volume ORDER BY message_id) AS volume
    FROM {{decode_ticks}}
    WHERE is_valid
    GROUP BY 1, 2, 3
)
SELECT symbol, ts, source,
       coalesce(incoming.price, existing.price) AS price, coalesce(incoming.volume, existing.volume) AS volume,
       CASE WHEN is_present IS NULL THEN 'inserted'
            WHEN incoming.price IS NULL THEN 'kept'
            WHEN incoming.price = existing.price AND incoming.volume = existing.volume THEN 'unchanged'
            ELSE 'updated' END AS action
FROM existing FULL JOIN incoming USING (symbol, ts, source)
