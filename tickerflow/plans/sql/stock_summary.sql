-- uses: current_figures
SELECT stock_name, '29/06/2024 00:00:00' AS date_of_query, recent_price, oldest_price,
    yearly_return, mean_price, min_price, max_price, stddev_price
FROM current_figures
WHERE bar_count > 0
