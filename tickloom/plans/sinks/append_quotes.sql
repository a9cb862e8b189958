SELECT concat_ws(':', 'all', request_id, symbol) AS id, symbol, price, change, change_percent, currency, ts,
       request_id AS origin_id
FROM {{price_quote_job}}
WHERE status = 'appended'
