SELECT symbol, bar_count, bar_date AS last_date, price, change, change_percent, quotes.currency,
       name, sector, market_cap, forecast_date, predicted_close
FROM {{latest_quotes}} AS quotes
JOIN {{forecast_job}} USING (symbol)
JOIN (
    SELECT symbol, count(*) AS bar_count
    FROM {{current_bars}}
    WHERE bar_date BETWEEN DATE '2023-03-30' AND DATE '2024-03-29'
    GROUP BY symbol
) USING (symbol)
LEFT JOIN {{current_profiles}} USING (symbol)
WHERE horizon = 5
