SELECT bar_interval, symbol, time_bucket(to_minutes(minutes), ts, TIMESTAMP '1970-01-01') AS bucket_start,
       first(price ORDER BY ts, tick_id)::DOUBLE AS open, max(price)::DOUBLE AS high, min(price)::DOUBLE AS low,
       last(price ORDER BY ts, tick_id)::DOUBLE AS close, coalesce(sum(volume), 0)::BIGINT AS volume,
       count(*) AS tick_count
FROM {{priced_ticks}},
     (VALUES ('1m', 1), ('2m', 2), ('5m', 5), ('15m', 15), ('30m', 30), ('60m', 60), ('90m', 90), ('1h', 60),
             ('1d', 1440)) AS intervals(bar_interval, minutes)
GROUP BY ALL
