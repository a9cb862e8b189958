SELECT bar_date, CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END AS level,
       coalesce(sector, 'ALL') AS sector, coalesce(industry, 'ALL') AS industry, count(*) AS symbol_count,
       count(*) FILTER (close > open) AS advancers, count(*) FILTER (close < open) AS decliners,
       avg((close - open) / open * 100) AS avg_change_percent, coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM (
    SELECT bar_date, open, close, volume,
           coalesce(nullif(sector, ''), 'N/A') AS sector, coalesce(nullif(industry, ''), 'N/A') AS industry
    FROM {{current_bars}} LEFT JOIN {{current_profiles}} USING (symbol)
    WHERE close > 0 AND {{positive: open}} IS NOT NULL
)
GROUP BY bar_date, ROLLUP (sector, industry)
