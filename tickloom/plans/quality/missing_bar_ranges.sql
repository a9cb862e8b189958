WITH bars AS {{current_bars}},
grid AS (
    SELECT symbol, bar_date, close, count(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS bars_so_far
    FROM (SELECT * FROM (SELECT DISTINCT symbol FROM bars), (SELECT DISTINCT bar_date FROM bars))
    LEFT JOIN bars USING (symbol, bar_date)
)
SELECT symbol, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*) AS missing_days,
       max(bar_date) = (SELECT max(bar_date) FROM bars) AS is_open
FROM grid
WHERE close IS NULL AND bars_so_far > 0
GROUP BY symbol, bars_so_far
