SELECT *, epoch_ms(floor(query_timestamp)::BIGINT)::DATE AS check_day
FROM stock_calls
WHERE stock_name IS NOT NULL AND query_timestamp >= 946684800000 AND query_timestamp < 4102444800000
