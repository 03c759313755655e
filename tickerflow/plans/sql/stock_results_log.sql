-- uses: requests_at_arrival
SELECT request_id, request_ts, stock_name, fetch_id, yearly_return, mean_price, min_price, max_price, stddev_price
FROM requests_at_arrival
WHERE kind = 'check' AND bar_count > 0
