WITH ticks AS MATERIALIZED {{union_sources}},
asked AS (SELECT DISTINCT run_id, unnest(symbols) AS symbol FROM ingest_runs),
missing AS (SELECT * FROM asked ANTI JOIN ticks USING (run_id, symbol))
SELECT run_id, run_kind,
       (SELECT count(DISTINCT response_id) FROM live_responses WHERE run_id = runs.run_id) AS response_count,
       (SELECT count(*) FROM ticks WHERE run_id = runs.run_id) AS tick_count,
       (SELECT count(symbol) FROM asked WHERE run_id = runs.run_id) AS requested_symbols,
       (SELECT count(symbol) FROM missing WHERE run_id = runs.run_id) AS missing_symbols
FROM ingest_runs AS runs
