WITH stored AS (
    SELECT 'stock_call_hive' AS table_name, stock_name, query_timestamp AS millis FROM stock_calls
    UNION ALL
    SELECT 'stock_operation_hive', stock_name, transaction_timestamp FROM stock_operations
), landed AS (
    SELECT *,
        CASE WHEN millis < epoch_ms(TIMESTAMP '2024-04-01') THEN 1
            WHEN millis < epoch_ms(TIMESTAMP '2024-05-01') THEN 2 ELSE 3 END AS own_load
    FROM stored
), readings AS (
    SELECT load_round, unnest(['stock_call_hive', 'stock_operation_hive']) AS table_name
    FROM (VALUES (1), (2), (3)) loads (load_round)
)
SELECT load_round, readings.table_name, count(own_load) AS row_count, count(DISTINCT stock_name) AS ticker_count
FROM readings LEFT JOIN landed ON landed.table_name = readings.table_name AND own_load <= load_round
GROUP BY ALL
