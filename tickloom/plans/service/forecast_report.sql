SELECT symbol, horizon, forecast_date::VARCHAR AS date_text,
       '$' || round(predicted_close::DECIMAL(38, 8), 2)::VARCHAR AS price_text
FROM {{forecast_job}}
