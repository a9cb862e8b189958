SELECT coalesce(nullif(sector, ''), 'N/A') AS sector,
       time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(15 * quarters_back) AS window_start,
       count(*) AS tick_count, count(DISTINCT symbol) AS symbol_count, sum(volume)::BIGINT AS total_volume
FROM {{live_ticks}} LEFT JOIN {{current_profiles}} USING (symbol), range(4) AS quarters(quarters_back)
GROUP BY 1, 2
