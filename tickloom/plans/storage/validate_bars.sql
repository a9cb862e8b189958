SELECT bar_id, symbol, bar_date, reasons = '' AS is_valid, reasons
FROM (
    SELECT *, concat_ws(',', if(length(symbol) > 10, 'symbol_too_long', NULL),
                        if(isfinite(open), NULL, 'missing_open'), if(isfinite(high), NULL, 'missing_high'),
                        if(isfinite(low), NULL, 'missing_low'), if(isfinite(close), NULL, 'missing_close'),
                        if(volume IS NULL, 'missing_volume', NULL)) AS reasons
    FROM daily_bars
)
