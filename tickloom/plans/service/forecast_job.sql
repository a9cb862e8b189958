SELECT symbol, horizon::INT AS horizon, last_date + horizon::INT AS forecast_date,
       intercept + slope * (bar_count - 1 + horizon) AS predicted_close
FROM {{fit_trend}}, range(1, 6) AS horizons(horizon)
