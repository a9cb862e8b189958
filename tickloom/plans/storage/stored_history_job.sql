WITH of_best_interval AS (
    SELECT * FROM {{append_bars}}
    WHERE bar_interval IN ('1d', '1m', '2m', '5m', '15m', '30m', '60m', '90m', '1h')
    QUALIFY bar_interval = first(bar_interval) OVER (
        PARTITION BY symbol, bar_date ORDER BY bar_interval = '1d' DESC, origin_id DESC, origin_index DESC)
), used AS (
    SELECT * FROM of_best_interval
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, bar_date, CASE WHEN bar_interval <> '1d' THEN ts END
        ORDER BY origin_id DESC, origin_index DESC)
)
SELECT symbol, bar_date, first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) AS close, TRY_CAST(sum(volume) AS BIGINT) AS volume, sum(dividends) AS dividends,
       CASE WHEN bar_interval = '1d' THEN max(stock_splits)
            ELSE coalesce(product(stock_splits) FILTER (stock_splits > 0), 0) END AS stock_splits,
       bar_interval AS source_interval, count(*) AS record_count
FROM used
GROUP BY symbol, bar_date, bar_interval
