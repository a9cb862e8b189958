SELECT zone_name, tick_id, symbol, {{utc: ts}} AS ts,
       local_time::DATE AS local_date, hour(local_time)::INT AS local_hour
FROM (
    SELECT *, timezone(zone_name, ts) AS local_time
    FROM stored_ticks, (VALUES ('UTC'), ('America/New_York')) AS zones(zone_name)
)
WHERE isodow(local_time) <= 5 AND hour(local_time) BETWEEN 9 AND 16
