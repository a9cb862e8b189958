-- Answers the rows of a table named asked, which has request_id, symbol and requested_at.
SELECT request_id, asked.symbol, date_trunc('second', requested_at) AS ts, close AS price,
       close - {{finite: open}} AS change, change / nullif(open, 0) * 100 AS change_percent,
       CASE WHEN close IS NOT NULL THEN coalesce(currency, 'USD') END AS currency
FROM asked
LEFT JOIN (SELECT * FROM daily_bars WHERE isfinite(close)) AS bars
       ON bars.symbol = asked.symbol AND {{utc: bars.fetched_at}} <= requested_at
LEFT JOIN {{current_profiles}} AS profiles ON profiles.symbol = asked.symbol
QUALIFY row_number() OVER (PARTITION BY request_id, asked.symbol ORDER BY bar_date DESC, bar_id DESC) = 1
