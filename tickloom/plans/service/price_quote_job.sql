WITH asked AS (
    SELECT request_id, coalesce(tickers, 'ZQORA') AS symbol, requested_at FROM {{requests}} WHERE route = 'price'
)
SELECT *, CASE WHEN price IS NULL THEN 'no_data'
               WHEN change_percent IS NULL OR length(symbol) > 10 OR length(currency) > 3 THEN 'rejected'
               ELSE 'appended' END AS status
FROM {{quotes_for_asked}}
