WITH fetches AS (
    SELECT symbol, bar_date, is_valid, {{utc: fetched_at}}::DATE AS load_date,
           load_date = min(load_date) OVER (PARTITION BY symbol, bar_date) AS is_new
    FROM daily_bars JOIN {{validate_bars}} USING (bar_id, symbol, bar_date)
), loads AS (
    SELECT load_date, count(*) FILTER (is_valid) AS appended_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
           count(DISTINCT (symbol, bar_date)) FILTER (is_new) AS inserted_keys,
           count(DISTINCT (symbol, bar_date)) FILTER (NOT is_new) AS replaced_keys
    FROM fetches
    GROUP BY load_date
)
SELECT *, (sum(inserted_keys) OVER (ORDER BY load_date))::BIGINT AS total_keys FROM loads
