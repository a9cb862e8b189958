SELECT * EXCLUDE (run_id),
       row_number() OVER (PARTITION BY symbol, ts, source ORDER BY response_id DESC, entry_index DESC) = 1 AS is_current
FROM {{union_sources}}
