SELECT symbol, ts, source,
       last(price ORDER BY response_id, entry_index) AS price,
       last(volume ORDER BY response_id, entry_index) AS volume,
       max(response_id) AS response_id, count(*) AS write_count
FROM (SELECT * FROM {{daily_series_ticks}} UNION ALL BY NAME SELECT * FROM {{chart_ticks}})
GROUP BY symbol, ts, source
