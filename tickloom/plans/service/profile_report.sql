SELECT symbol, coalesce(nullif(name, ''), 'N/A') AS name, coalesce(nullif(sector, ''), 'N/A') AS sector,
       coalesce(nullif(industry, ''), 'N/A') AS industry, coalesce(nullif(country, ''), 'N/A') AS country,
       coalesce(nullif(website, ''), 'N/A') AS website,
       coalesce(nullif(description, ''), 'No description available.') AS description,
       if(market_cap <> 0, '$' || {{two_decimals: market_cap / 1e9}} || ' billion', 'N/A') AS market_cap_text,
       if(employees <> 0, printf('%,d', employees), 'N/A') AS employees_text
FROM (SELECT DISTINCT symbol FROM company_responses) LEFT JOIN {{current_profiles}} USING (symbol)
