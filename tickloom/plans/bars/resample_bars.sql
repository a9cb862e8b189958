WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1) // 5 AS five FROM {{current_bars}}
), bucketed AS (
    SELECT *, '5d' AS bar_interval, min(bar_date) OVER (PARTITION BY symbol, five) AS bucket_start FROM numbered
    UNION ALL SELECT *, '1wk', date_trunc('week', bar_date)::DATE FROM numbered
    UNION ALL SELECT *, '1mo', date_trunc('month', bar_date)::DATE FROM numbered
    UNION ALL SELECT *, '3mo', date_trunc('quarter', bar_date)::DATE FROM numbered
)
SELECT bar_interval, symbol, bucket_start, first({{finite: open}} ORDER BY bar_date) AS open,
       max({{finite: high}}) AS high, min({{finite: low}}) AS low, last(close ORDER BY bar_date) AS close,
       coalesce(sum(volume), 0)::BIGINT AS volume, coalesce(sum({{finite: dividends}}), 0) AS dividends,
       coalesce(product({{positive: stock_splits}}), 0) AS stock_splits, count(*) AS bar_count
FROM bucketed
GROUP BY bar_interval, symbol, bucket_start
