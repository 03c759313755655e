SELECT *,
    epoch_ms(floor(transaction_timestamp)::BIGINT)::DATE AS trade_day,
    coalesce(event_type LIKE '%buy%', false) AS is_buy,
    coalesce(event_type LIKE '%sell%', false) AS is_sell,
    (is_buy::BIGINT - is_sell::BIGINT) * coalesce(quantity, 0) AS net
FROM stock_operations
WHERE stock_name IS NOT NULL
    AND transaction_timestamp >= 946684800000 AND transaction_timestamp < 4102444800000
