SELECT symbol, count(*) AS mention_estimate, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (
    SELECT DISTINCT request_id, unnest(if(route = 'multiple', string_split(tickers, ','), [tickers])) AS symbol
    FROM api_requests
)
WHERE symbol <> ''
GROUP BY symbol
QUALIFY mention_estimate * 200 >= total_mentions
