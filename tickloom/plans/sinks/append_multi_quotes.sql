SELECT concat_ws(':', 'all', request_id, symbol) AS id, symbol, price, change, change_percent, currency, ts,
       request_id AS origin_id
FROM {{multi_quote_job}}
WHERE change_percent IS NOT NULL AND length(symbol) <= 10 AND length(currency) <= 3
