SELECT list_name, tick_id, symbol, price::DOUBLE AS price, volume, ts, source
FROM {{ticks}} JOIN (SELECT DISTINCT * FROM watchlists) USING (symbol)
