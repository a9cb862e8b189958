SELECT DISTINCT symbol, source, ts, price, volume FROM {{live_ticks}}
