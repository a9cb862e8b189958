SELECT *, ts::DATE AS trade_date FROM {{ticks}} WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
