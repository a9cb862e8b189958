SELECT * REPLACE ({{utc: ts}} AS ts) FROM stored_ticks
