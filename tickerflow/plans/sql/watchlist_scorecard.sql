-- uses: sided_trades, current_figures
SELECT w.stock_name, company_name,
    (SELECT count(*) FROM stock_calls c WHERE c.stock_name = w.stock_name) AS checks,
    (SELECT coalesce(sum(quantity), 0) FROM sided_trades t WHERE t.stock_name = w.stock_name AND side = 'buy')::BIGINT
        AS shares_bought,
    (SELECT coalesce(sum(quantity), 0) FROM sided_trades t WHERE t.stock_name = w.stock_name AND side = 'sell')::BIGINT
        AS shares_sold,
    yearly_return, stddev_price
FROM watchlist w LEFT JOIN current_figures f ON f.stock_name = w.stock_name
