WITH charts AS (
    SELECT response_id, symbol,
           {{json_list: chart -> 'timestamp'}} AS times,
           {{json_list: chart -> '$.indicators.quote[0].close'}} AS closes,
           {{json_list: chart -> '$.indicators.quote[0].volume'}} AS volumes
    FROM (SELECT *, {{json_object: body}} -> '$.chart.result[0]' AS chart FROM backfill_responses)
    WHERE lower(timeframe) IN ('intraday', 'weekly')
), points AS (
    SELECT response_id, symbol, generate_subscripts(times, 1) AS place,
           unnest(times) AS epoch, unnest(closes) AS close, unnest(volumes) AS shares
    FROM charts
)
SELECT response_id, (place - 1)::INT AS entry_index, symbol, {{json_number: close}} AS price,
       {{json_whole_number: shares}} AS volume, {{json_epoch_time: epoch}} AS ts, 'Yahoo Finance' AS source
FROM points
WHERE price IS NOT NULL AND volume IS NOT NULL AND ts IS NOT NULL
