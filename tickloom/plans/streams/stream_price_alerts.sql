WITH fresh AS (
    SELECT * FROM {{live_ticks}}
    WHERE price > 0
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY symbol, source ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT message_id, symbol, source, ts, price,
       lag(price) OVER (PARTITION BY symbol, source ORDER BY message_id) AS previous_price,
       (price / previous_price - 1) * 100 AS move_percent
FROM fresh
QUALIFY price / previous_price > 1.05 OR price / previous_price < 0.95
