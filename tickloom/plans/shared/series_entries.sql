-- The last entry per key of the time-keyed object at the given JSON path of each backfill response.
SELECT response_id, symbol, timeframe, entry.key,
       {{json_number: entry.value -> '$."4. close"'}} AS price,
       {{json_whole_number: entry.value -> '$."5. volume"'}} AS volume
FROM (SELECT *, {{json_object: body}} -> :value AS series FROM backfill_responses), json_each(series) AS entry
QUALIFY row_number() OVER (PARTITION BY response_id, entry.key ORDER BY entry.id DESC) = 1
