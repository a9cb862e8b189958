SELECT symbol, price, change, change_percent, currency, ts, request_id AS origin_id
FROM {{price_quote_job}}
WHERE status <> 'no_data'
QUALIFY request_id = max(request_id) OVER (PARTITION BY symbol, ts)
