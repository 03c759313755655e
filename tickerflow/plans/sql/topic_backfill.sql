-- uses: topic_trades
SELECT stock_name, count(*) FILTER (NOT is_added) AS rows_before, count(*) FILTER (is_added) AS rows_added,
    count(*) AS rows_after, sum(quantity)::BIGINT AS total_quantity
FROM (
    SELECT stock_name, quantity, false AS is_added FROM stock_operations
    UNION ALL
    SELECT stock_name, quantity, true FROM topic_trades
)
GROUP BY ALL
