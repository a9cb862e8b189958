WITH outcomes AS (
    SELECT DISTINCT source, response_id, {{utc: fetched_at}} AS fetched_at,
           coalesce(json_type(doc -> 'Global Quote') = 'OBJECT'
                    OR json_type(doc -> '$.quoteResponse.result') = 'ARRAY', false) AS answered
    FROM (SELECT *, {{json_object: body}} AS doc FROM live_responses)
), stretches AS (
    SELECT *, sum(answered::INT) OVER in_order AS stretch, lead(fetched_at) OVER in_order AS next_at
    FROM outcomes
    WINDOW in_order AS (PARTITION BY source ORDER BY fetched_at, response_id)
)
SELECT source, first(response_id ORDER BY fetched_at, response_id) AS first_response_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, count(*) AS failed_count,
       last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM stretches
WHERE NOT answered
GROUP BY source, stretch
HAVING count(*) >= 2
