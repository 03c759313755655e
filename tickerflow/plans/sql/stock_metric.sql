-- uses: current_figures
SELECT stock_name,
    unnest(['yearly_return', 'mean_price', 'min_price', 'max_price', 'stddev_price']) AS metric,
    unnest([yearly_return, mean_price, min_price, max_price, stddev_price]) AS metric_value
FROM current_figures
WHERE bar_count > 0
