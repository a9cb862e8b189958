SELECT symbol, bar_date, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS bar_index, close,
       symbol || ' Price' AS series_label
FROM {{current_bars}}
