SELECT run_kind, time_bucket(to_minutes(if(run_kind = 'indices', 15, 5)), started) AS slot_start, symbol, source,
       count(*) AS tick_count,
       last(price ORDER BY response_id, entry_index) AS price,
       last(volume ORDER BY response_id, entry_index) AS volume,
       last(ts ORDER BY response_id, entry_index) AS ts
FROM {{union_sources}} AS ticks
JOIN (SELECT run_id, run_kind, {{utc: started_at}} AS started FROM ingest_runs) USING (run_id)
WHERE run_kind IN ('scheduled', 'indices') AND isodow(started) <= 5 AND hour(started) BETWEEN 9 AND 16
  AND EXISTS (SELECT 1 FROM watchlists WHERE list_name = run_kind AND watchlists.symbol = ticks.symbol)
GROUP BY ALL
