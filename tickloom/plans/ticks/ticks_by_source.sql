SELECT * FROM {{ticks_by_symbol}} WHERE source = 'Yahoo Finance'
