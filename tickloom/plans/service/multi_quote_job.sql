WITH asked AS (
    SELECT DISTINCT request_id, requested_at, unnest(coalesce(
        string_split(tickers, ','), (SELECT list(symbol) FROM watchlists WHERE list_name = 'multi_quote')
    )) AS symbol
    FROM {{requests}}
    WHERE route = 'multiple'
)
SELECT *, CASE WHEN price IS NULL THEN 'No data found for ticker ' || symbol END AS error FROM {{quotes_for_asked}}
