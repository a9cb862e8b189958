SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY bar_id DESC) = 1
