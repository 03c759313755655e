WITH counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (stock_name IS NULL) AS no_ticker,
        count(*) FILTER (stock_name = '' OR regexp_matches(stock_name, '[^A-Z0-9._-]')) AS odd_ticker,
        count(*) FILTER (event_type IS NULL OR NOT regexp_matches(event_type, 'buy|sell')) AS no_side,
        count(*) FILTER (event_type LIKE '%buy%' AND event_type LIKE '%sell%') AS both_sides,
        count(*) FILTER (quantity IS NULL OR quantity <= 0) AS bad_quantity,
        count(*) FILTER (price IS NULL OR NOT isfinite(price) OR price <= 0) AS bad_price,
        count(*) FILTER (
            isfinite(price) AND isfinite(transaction_amount) AND abs(transaction_amount - price * quantity) > 0.005
        ) AS amount_mismatch,
        count(*) FILTER (
            (transaction_timestamp >= 946684800000 AND transaction_timestamp < 4102444800000) IS NOT true
        ) AS bad_time,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_operations)) AS repeat
    FROM stock_operations
)
SELECT defect, failing_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME defect VALUE failing_rows)
