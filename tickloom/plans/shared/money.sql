CASE WHEN isfinite(:value) THEN
    if(:value < 0, '-', '')
    || coalesce(MAP(['USD', 'EUR', 'GBP', 'CAD', 'JPY'], ['$', '€', '£', 'CA$', '¥'])[currency], currency || ' ')
    || if(currency = 'JPY',
          printf('%,d', round(abs(:value)::VARCHAR::DECIMAL(38, 20))::BIGINT),
          printf('%,d', trunc(round(abs(:value)::VARCHAR::DECIMAL(38, 20), 2))::BIGINT)
              || right(round(abs(:value)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR, 3))
END
