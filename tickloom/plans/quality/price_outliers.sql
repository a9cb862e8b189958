WITH medians AS (
    SELECT symbol, trade_date, prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1] AS twice_median
    FROM (
        SELECT symbol, trade_date, list(price::DECIMAL(30, 4) ORDER BY price) AS prices
        FROM {{priced_ticks}}
        GROUP BY ALL
    )
    WHERE len(prices) >= 5
)
SELECT tick_id, symbol, ts, source, price::DOUBLE AS price, twice_median::DOUBLE / 2 AS median_price,
       (price::DOUBLE - median_price) / median_price * 100 AS deviation_percent
FROM {{priced_ticks}} JOIN medians USING (symbol, trade_date)
WHERE twice_median > 0 AND abs(price::DECIMAL(30, 4) * 2 - twice_median) * 5 > twice_median
