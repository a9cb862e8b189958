SELECT * FROM {{last_fetches}} WHERE isfinite(close)
