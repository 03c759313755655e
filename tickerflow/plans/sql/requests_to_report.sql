-- uses: served_requests
WITH published AS (
    SELECT if(map_contains(headers, 'stock_name'), headers['stock_name'], stock_name) AS stock_name,
        if(map_contains(headers, 'event_type'), headers['event_type'], kind || '_' || served_requests.stock_name)
            AS event_type,
        if(map_contains(headers, 'quantity'), NULL, quantity) AS quantity, price
    FROM served_requests
    WHERE price <> 0 AND map_contains(headers, 'price') IS NOT TRUE
        AND coalesce(headers['quantity'], headers['transaction_amount'], headers['transaction_timestamp']) IS NULL
)
SELECT stock_name,
    sum(quantity)::BIGINT AS total_quantity_purchased,
    avg(price / nullif(quantity, 0)) AS avg_price_per_stock
FROM published
WHERE event_type LIKE '%buy%'
GROUP BY ALL
ORDER BY total_quantity_purchased DESC, stock_name NULLS LAST
LIMIT 5
