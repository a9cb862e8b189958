SELECT lookup_id, count(tick_id) AS tick_count, coalesce(sum(volume), 0)::BIGINT AS total_volume,
       avg(price)::DOUBLE AS avg_price, {{utc: min(ts)}} AS first_ts, {{utc: max(ts)}} AS last_ts
FROM tick_lookups
LEFT JOIN (
    SELECT lookup_id, tick_id, price, volume, ts
    FROM tick_lookups AS lookups JOIN stored_ticks AS ticks USING (symbol)
    WHERE (lookups.source IS NULL OR lookups.source = ticks.source)
      AND (start_ts IS NULL OR ts >= start_ts) AND (end_ts IS NULL OR ts <= end_ts)
) USING (lookup_id)
GROUP BY lookup_id
