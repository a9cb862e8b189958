WITH runs AS (
    SELECT symbol, name, sector, industry, country, min(fetched_at) AS valid_from, min(place) AS place,
           count(*) AS lookup_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS place,
               row_number() OVER (
                   PARTITION BY symbol, name, sector, industry, country ORDER BY fetched_at, response_id
               ) AS place_among_equals
        FROM {{company_profiles}}
    )
    GROUP BY symbol, name, sector, industry, country, place - place_among_equals
)
SELECT symbol, (row_number() OVER in_order)::INT AS version, name, sector, industry, country, valid_from,
       lead(valid_from) OVER in_order AS valid_to, lookup_count
FROM runs
WINDOW in_order AS (PARTITION BY symbol ORDER BY place)
