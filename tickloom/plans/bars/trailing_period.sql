SELECT period, symbol, bar_date, bar_id, close
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS recency
    FROM {{current_bars}}
    WHERE bar_date <= DATE '2024-03-29'
), {{periods}}
WHERE coalesce(recency <= bars, bar_date > DATE '2024-03-29' - to_months(months), true)
