WITH hit AS (
    SELECT DISTINCT symbol, source,
           time_bucket(to_minutes(if(starts_with(symbol, '^'), 15, 5)), ts) AS slot_ts, 1 AS hits
    FROM {{ticks}}
    WHERE symbol IS NOT NULL AND source IS NOT NULL AND ts IS NOT NULL
), grid AS (
    SELECT symbol, source, slot_ts::DATE AS trade_date, hits,
           count(hits) OVER (PARTITION BY symbol, source, slot_ts::DATE ORDER BY slot_ts) AS stretch
    FROM (SELECT DISTINCT symbol, source FROM hit)
    JOIN {{polling_slots}} ON is_index = starts_with(symbol, '^')
    LEFT JOIN hit USING (symbol, source, slot_ts)
)
SELECT symbol, source, trade_date, sum(slots)::INT AS expected_slots, sum(covered)::INT AS covered_slots,
       max(slots - covered)::INT AS longest_gap_slots
FROM (SELECT symbol, source, trade_date, stretch, count(*) AS slots, count(hits) AS covered FROM grid GROUP BY ALL)
GROUP BY ALL
