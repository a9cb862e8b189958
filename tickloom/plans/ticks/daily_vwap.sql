SELECT symbol, source, trade_date, sum(traded)::BIGINT AS traded_volume,
       sum(price::DOUBLE * traded) / nullif(sum(traded), 0) AS vwap, count(*) AS tick_count
FROM (
    SELECT *, greatest(volume - greatest(max(volume) OVER earlier, 0), 0) AS traded
    FROM {{priced_ticks}}
    WHERE source IS NOT NULL AND volume IS NOT NULL AND price > 0
    WINDOW earlier AS (
        PARTITION BY symbol, source, trade_date ORDER BY ts, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY ALL
