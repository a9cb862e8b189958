WITH missed AS (
    SELECT symbol, bar_date
    FROM {{missing_bar_ranges}} JOIN (SELECT DISTINCT bar_date FROM {{current_bars}})
      ON bar_date BETWEEN gap_start AND gap_end
), bodies AS (
    SELECT response_id, {{json_object: body}} AS doc FROM backfill_responses
    WHERE lower(coalesce(timeframe, '')) <> 'intraday'
), candidates AS (
    SELECT response_id, 0 AS entry_index, symbol, ts::DATE AS bar_date, price, volume,
           ['$."Time Series (Daily)"."' || ts::DATE || '"."' || key || '"'
            FOR key IN ['1. open', '2. high', '3. low']] AS paths
    FROM {{daily_series_ticks}}
    UNION ALL
    SELECT response_id, entry_index, symbol, ts::DATE, price, volume,
           ['$.chart.result[0].indicators.quote[0].' || key || '[' || entry_index || ']'
            FOR key IN ['open', 'high', 'low']]
    FROM {{chart_ticks}}
), chosen AS (
    SELECT * FROM missed LEFT JOIN (FROM candidates SEMI JOIN bodies USING (response_id)) USING (symbol, bar_date)
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY response_id DESC, entry_index DESC) = 1
)
SELECT symbol, bar_date, CASE WHEN response_id IS NULL THEN 'unfilled' ELSE 'filled' END AS status, response_id,
       {{json_number: written[1]}} AS open, {{json_number: written[2]}} AS high, {{json_number: written[3]}} AS low,
       price AS close, volume
FROM (SELECT chosen.*, [json_extract(doc, path) FOR path IN paths] AS written
      FROM chosen LEFT JOIN bodies USING (response_id))
