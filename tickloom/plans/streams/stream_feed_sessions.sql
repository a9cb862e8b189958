WITH marked AS (
    SELECT symbol, ts, ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts) + INTERVAL 30 MINUTE AS follows_silence
    FROM {{live_ticks}}
)
SELECT symbol, min(ts) AS session_start, max(ts) AS session_end, count(*) AS tick_count
FROM (SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY symbol ORDER BY ts) AS silences FROM marked)
GROUP BY symbol, silences
