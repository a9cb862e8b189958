SELECT 'all:' || response_id || ':0' AS id, symbol, name, sector, industry, country, website, description,
       market_cap, employees, response_id AS origin_id
FROM {{company_profiles}}
WHERE length(symbol) <= 10 AND length(website) <= 255
  AND greatest(length(name), length(sector), length(industry), length(country)) <= 100
