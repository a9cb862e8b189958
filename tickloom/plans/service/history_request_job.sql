WITH asked AS (
    SELECT request_id, coalesce(tickers, 'ZQORA') AS symbol, requested_at::DATE AS as_of,
           coalesce(period, '1mo') AS period, coalesce(bar_interval, '1d') AS bar_interval
    FROM {{requests}}
    WHERE route = 'historical'
), valid AS (
    SELECT * FROM asked JOIN {{periods}} USING (period) WHERE bar_interval IN ('1d', '5d', '1wk', '1mo', '3mo')
), kept AS (
    SELECT request_id, bar_interval, bar_date, close
    FROM valid JOIN {{current_bars}} USING (symbol)
    WHERE bar_date <= as_of AND coalesce(bar_date > as_of - to_months(months), true)
    QUALIFY coalesce(row_number() OVER (PARTITION BY request_id ORDER BY bar_date DESC) <= bars, true)
), answers AS (
    SELECT request_id, min(bar_date) AS first_date, max(bar_date) AS last_date, arg_max(close, bar_date) AS last_close,
           CASE bar_interval WHEN '1d' THEN count(*)
                             WHEN '5d' THEN (count(*) + 4) // 5
                             WHEN '1wk' THEN count(DISTINCT date_trunc('week', bar_date))
                             WHEN '1mo' THEN count(DISTINCT date_trunc('month', bar_date))
                             ELSE count(DISTINCT date_trunc('quarter', bar_date)) END AS records
    FROM kept
    GROUP BY request_id, bar_interval
)
SELECT request_id, symbol,
       CASE WHEN request_id NOT IN (SELECT request_id FROM valid) THEN 'bad_request'
            WHEN records IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       coalesce(records, 0) AS record_count, first_date, last_date, last_close
FROM asked LEFT JOIN answers USING (request_id)
