WITH known AS (
    SELECT * FROM {{priced_ticks}} WHERE source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, source, ts ORDER BY tick_id DESC) = 1
), grid AS (
    SELECT symbol, source, slot_ts
    FROM (SELECT DISTINCT symbol, source FROM known) JOIN {{polling_slots}} ON is_index = starts_with(symbol, '^')
)
SELECT grid.*, ts AS tick_ts, price::DOUBLE AS price, volume
FROM grid ASOF JOIN known ON grid.symbol = known.symbol AND grid.source = known.source AND slot_ts >= ts
