SELECT * REPLACE (price::DOUBLE AS price) FROM {{ticks}} WHERE symbol = 'ZQORA'
