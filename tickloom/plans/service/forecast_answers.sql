-- The result of forecast_documents without the documents themselves.
WITH asked AS (
    SELECT request_id, coalesce(tickers, 'ZQORA') AS symbol, requested_at::DATE AS as_of,
           CASE WHEN forecast_days IS NULL THEN 5
                WHEN regexp_full_match(forecast_days, '[0-9]{1,4}') THEN nullif(forecast_days::INT, 0) END AS days
    FROM {{requests}}
    WHERE route = 'predict'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY bar_date) - 1 AS step
    FROM asked JOIN {{current_bars}} USING (symbol)
    WHERE bar_date > as_of - INTERVAL 1 MONTH AND bar_date <= as_of
), finals AS (
    SELECT request_id, max(bar_date) + days AS final_date,
           avg(close) + if(count(*) = 1, 0, regr_slope(close, step)) * (max(step) + days - avg(step)) AS final_close
    FROM numbered
    GROUP BY request_id, days
)
SELECT request_id, symbol,
       CASE WHEN days IS NULL THEN 'bad_request' WHEN final_date IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       final_date, final_close
FROM asked LEFT JOIN finals USING (request_id)
