WITH batches AS (
    SELECT *, {{json_list: doc -> '$.quoteResponse.result'}} AS quotes
    FROM (SELECT DISTINCT *, {{json_object: body}} AS doc FROM live_responses WHERE source = 'Yahoo Finance')
)
SELECT response_id, (place - 1)::INT AS entry_index, run_id,
       {{json_text: quote -> 'symbol'}} AS symbol,
       {{json_number: quote -> 'regularMarketPrice'}} AS price,
       {{json_whole_number: quote -> 'regularMarketVolume'}} AS volume,
       coalesce({{json_epoch_time: quote -> 'regularMarketTime'}}, {{utc: fetched_at}}) AS ts, source
FROM (SELECT *, unnest(quotes) AS quote, generate_subscripts(quotes, 1) AS place FROM batches)
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
