SELECT symbol, price, change, change_percent, currency, ts, request_id AS origin_id
FROM {{multi_quote_job}}
WHERE error IS NULL
QUALIFY request_id = max(request_id) OVER (PARTITION BY symbol, ts)
