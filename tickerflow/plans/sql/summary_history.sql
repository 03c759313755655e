-- uses: fetch_figures
SELECT fetch_id, stock_name, fetched_at,
    CASE WHEN NOT is_object THEN 'malformed' WHEN listed = 0 THEN 'no_history'
        WHEN bar_count = 0 THEN 'no_prices' ELSE 'ok' END AS status,
    bar_count::INT AS bar_count,
    (listed - bar_count)::INT AS dropped_count,
    yearly_return, mean_price, min_price, max_price, stddev_price
FROM fetch_figures
