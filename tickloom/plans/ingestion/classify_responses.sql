SELECT response_id, requested, {{utc: fetched_at}} AS fetched_at,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN {{json_number: doc -> '$."Global Quote"."05. price"'}}
                 + {{json_number: doc -> '$."Global Quote"."06. volume"'}} IS NOT NULL THEN 'ok'
            WHEN json_exists(doc, 'Global Quote') THEN 'malformed'
            WHEN json_exists(doc, 'Note') THEN 'rate_limited'
            WHEN json_exists(doc, 'Error Message') THEN 'api_error'
            ELSE 'unrecognized' END AS status,
       CASE status WHEN 'rate_limited' THEN {{json_text: doc -> 'Note'}}
                   WHEN 'api_error' THEN {{json_text: doc -> 'Error Message'}} END AS message
FROM (SELECT DISTINCT *, {{json_object: body}} AS doc FROM live_responses WHERE source = 'Alpha Vantage')
