-- uses: routed_requests, current_figures
SELECT r.*, f.* EXCLUDE (stock_name),
    CASE kind WHEN 'buy' THEN buy_price WHEN 'sell' THEN sell_price END AS price,
    CASE
        WHEN kind IN ('no_route', 'bad_action', 'bad_quantity') THEN kind
        WHEN kind = 'check' AND coalesce(bar_count, 0) = 0 THEN 'no_quote'
        WHEN kind IN ('buy', 'sell') AND price IS NULL THEN 'no_quote'
    END AS reason
FROM routed_requests r LEFT JOIN current_figures f ON f.stock_name = r.stock_name
