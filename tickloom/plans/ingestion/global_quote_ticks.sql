SELECT response_id, 0 AS entry_index, run_id, requested AS symbol,
       {{json_number: doc -> '$."Global Quote"."05. price"'}} AS price,
       {{json_whole_number: doc -> '$."Global Quote"."06. volume"'}} AS volume,
       {{utc: fetched_at}} AS ts, source
FROM (SELECT DISTINCT *, {{json_object: body}} AS doc FROM live_responses WHERE source = 'Alpha Vantage')
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
