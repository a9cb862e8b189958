SELECT symbol, response_id, name, sector, industry, country, website, description, market_cap, employees,
       appended_rows, refused_rows
FROM {{current_profiles}}
JOIN (
    SELECT symbol,
           count(*) FILTER (length(symbol) <= 10 AND length(website) <= 255
               AND greatest(length(name), length(sector), length(industry), length(country)) <= 100) AS appended_rows,
           count(*) - appended_rows AS refused_rows
    FROM {{company_profiles}}
    GROUP BY symbol
) USING (symbol)
