SELECT ticks.symbol, trade_date, count(*) AS tick_count, last(price ORDER BY ts, tick_id)::DOUBLE AS last_price,
       close AS bar_close, last_price - close AS close_gap,
       CASE WHEN isfinite(low) AND isfinite(high) AND low <= high
            THEN count(*) FILTER (price::DOUBLE < low OR price::DOUBLE > high) END AS outside_count
FROM {{priced_ticks}} AS ticks
LEFT JOIN {{current_bars}} AS bars ON bars.symbol = ticks.symbol AND bar_date = trade_date
GROUP BY ticks.symbol, trade_date, close, low, high
