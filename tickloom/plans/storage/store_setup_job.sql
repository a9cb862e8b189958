WITH keyed(table_name, key_columns) AS (
    VALUES ('stock_data', 'symbol,ts,source'), ('market_historical_data', 'symbol,ts'), ('stock_price', 'symbol,ts'),
           ('multiple_stock_prices', 'symbol,ts'), ('stock_info', 'symbol'), ('raw_stock_data', 'symbol,ts,source')
), appended(table_name) AS (
    VALUES ('stock_data'), ('market_historical_data'), ('stock_price'), ('multiple_stock_prices'), ('stock_info'),
           ('aggregated_stock_data')
)
SELECT table_name, 'keyed' AS store_form, key_columns, 0::BIGINT AS row_count FROM keyed
UNION ALL
SELECT table_name, 'append', '', if(table_name = 'stock_data', (SELECT count(*) FROM stored_ticks), 0) FROM appended
