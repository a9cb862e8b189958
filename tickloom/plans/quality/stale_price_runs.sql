SELECT symbol, source, min(ts) AS run_start, max(ts) AS run_end, price::DOUBLE AS price, count(*) AS tick_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, source, trade_date ORDER BY ts, tick_id)
              - row_number() OVER (PARTITION BY symbol, source, trade_date, price ORDER BY ts, tick_id) AS run
    FROM {{priced_ticks}}
    WHERE source IS NOT NULL
)
GROUP BY symbol, source, trade_date, price, run
HAVING count(*) >= 3 AND max(ts) >= min(ts) + INTERVAL 30 MINUTE
