SELECT * FROM {{ticks_by_symbol}} WHERE ts BETWEEN TIMESTAMP '2024-03-04 09:00:00' AND TIMESTAMP '2024-03-08 17:00:00'
