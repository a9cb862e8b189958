SELECT response_id, symbol, {{utc: fetched_at}} AS fetched_at,
       coalesce({{json_text: doc -> 'shortName'}}, '') AS name,
       coalesce({{json_text: doc -> 'sector'}}, '') AS sector,
       coalesce({{json_text: doc -> 'industry'}}, '') AS industry,
       coalesce({{json_text: doc -> 'country'}}, '') AS country,
       coalesce({{json_text: doc -> 'website'}}, '') AS website,
       coalesce({{json_text: doc -> 'longBusinessSummary'}}, '') AS description,
       coalesce({{json_whole_number: doc -> 'marketCap'}}, 0) AS market_cap,
       coalesce({{json_whole_number: doc -> 'fullTimeEmployees'}}, 0) AS employees,
       {{json_text: doc -> 'currency'}} AS currency
FROM (SELECT *, {{json_object: body}} AS doc FROM company_responses)
WHERE doc IS NOT NULL AND (doc ->> 'error') IS NULL
