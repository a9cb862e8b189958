SELECT symbol, source, ts,
       count(*) FILTER (is_stored) AS stored_count, count(*) FILTER (NOT is_stored) AS published_count,
       CASE WHEN published_count = 0 THEN 'not_published'
            WHEN stored_count = 0 THEN 'not_stored' ELSE 'count_differs' END AS status
FROM (
    SELECT symbol, source, date_trunc('second', ts) AS ts, true AS is_stored FROM {{ticks}}
    UNION ALL
    SELECT symbol, source, ts, false FROM {{decode_ticks}}
)
WHERE symbol IS NOT NULL AND source IS NOT NULL AND ts::DATE BETWEEN DATE '2024-03-11' AND DATE '2024-03-13'
GROUP BY symbol, source, ts
HAVING stored_count <> published_count
