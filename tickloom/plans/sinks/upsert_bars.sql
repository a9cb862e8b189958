SELECT symbol, ts, open, high, low, close, volume, payload_id AS origin_id, record_index AS origin_index
FROM {{history_load_job}}
WHERE is_current
