WITH ticks AS {{backfill_by_timeframe}},
keys AS (
    SELECT symbol, bool_or(is_new) AS is_loaded, bool_or(NOT is_new) AS was_there
    FROM (SELECT symbol, ts, source, true AS is_new FROM ticks UNION SELECT symbol, ts, source, false FROM {{ticks}})
    WHERE ts IS NOT NULL AND source IS NOT NULL
    GROUP BY symbol, ts, source
)
SELECT symbol, coalesce(asked, 0) AS response_count, response_count - coalesce(answered, 0) AS empty_responses,
       coalesce(loaded, 0) AS tick_count, first_ts, last_ts, coalesce(inserted, 0) AS inserted_keys,
       coalesce(replaced, 0) AS replaced_keys, coalesce(total, 0) AS total_keys
FROM (SELECT DISTINCT symbol FROM watchlists)
LEFT JOIN (SELECT symbol, count(*) AS asked FROM backfill_responses GROUP BY 1) USING (symbol)
LEFT JOIN (SELECT symbol, count(DISTINCT response_id) AS answered, count(*) AS loaded,
                  min(ts) AS first_ts, max(ts) AS last_ts
           FROM ticks GROUP BY 1) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) FILTER (NOT was_there) AS inserted,
                  count(*) FILTER (is_loaded AND was_there) AS replaced, count(*) AS total
           FROM keys GROUP BY 1) USING (symbol)
