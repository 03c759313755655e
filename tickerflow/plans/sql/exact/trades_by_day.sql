SELECT
    CASE WHEN transaction_timestamp >= 946684800000 AND transaction_timestamp < 4102444800000
        THEN epoch_ms(floor(transaction_timestamp)::BIGINT)::DATE::VARCHAR ELSE 'unknown' END AS event_day,
    count(*) AS row_count,
    count(DISTINCT stock_name) AS ticker_count,
    sum(quantity)::BIGINT AS total_quantity
FROM stock_operations
GROUP BY event_day
