WITH usable AS (
    SELECT tick_id, symbol, ts, price::DOUBLE AS price, source FROM {{priced_ticks}} WHERE price > 0
), other AS (
    SELECT * FROM usable WHERE source = 'Yahoo Finance'
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY tick_id DESC) = 1
)
SELECT own.* EXCLUDE (source),
       if(other.ts >= own.ts - INTERVAL 5 MINUTE, other.ts, NULL) AS other_ts,
       if(other_ts IS NULL, NULL, other.price) AS other_price,
       (own.price - other_price) / other_price * 100 AS gap_percent
FROM usable AS own ASOF LEFT JOIN other ON own.symbol = other.symbol AND own.ts >= other.ts
WHERE own.source = 'Alpha Vantage'
