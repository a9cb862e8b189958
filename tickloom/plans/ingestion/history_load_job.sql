SELECT *,
       length(symbol) <= 10 AND open + high + low + close + volume IS NOT NULL AS is_appended,
       row_number() OVER (PARTITION BY symbol, ts ORDER BY payload_id DESC, record_index DESC) = 1 AS is_current
FROM {{bars_from_records}}
