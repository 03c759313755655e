WITH call_counts AS (
    UNPIVOT (SELECT 'stock_calls' AS source, count(*) AS row_count, count(COLUMNS(*)) AS '\0' FROM stock_calls)
    ON COLUMNS(* EXCLUDE (source, row_count)) INTO NAME column_name VALUE non_null_count
), operation_counts AS (
    UNPIVOT (
        SELECT 'stock_operations' AS source, count(*) AS row_count, count(COLUMNS(*)) AS '\0' FROM stock_operations
    )
    ON COLUMNS(* EXCLUDE (source, row_count)) INTO NAME column_name VALUE non_null_count
)
SELECT rtrim(source, 's') || '_hive' AS table_name, counted.column_name, column_index AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' END AS data_type,
    row_count, non_null_count
FROM (SELECT * FROM call_counts UNION ALL SELECT * FROM operation_counts) counted
JOIN duckdb_columns() listed ON listed.table_name = source AND listed.column_name = counted.column_name
