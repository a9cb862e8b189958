SELECT symbol, ts, price, source,
       first_value(price) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts, message_id) AS day_open,
       price - day_open AS change, change / nullif(day_open, 0) * 100 AS change_percent
FROM {{live_ticks}}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, message_id DESC) = 1
