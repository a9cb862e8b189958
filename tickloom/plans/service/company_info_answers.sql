SELECT request_id, asked.symbol, response_id, name, sector, industry, country, website, description, market_cap,
       employees, CASE WHEN response_id IS NULL THEN 'No data found for ticker ' || asked.symbol END AS error
FROM (SELECT *, coalesce(tickers, 'ZQORA') AS symbol FROM {{requests}} WHERE route = 'info') AS asked
LEFT JOIN {{company_profiles}} AS profiles ON profiles.symbol = asked.symbol AND fetched_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id DESC) = 1
