-- uses: served_requests
SELECT request_id, stock_name,
    strftime(make_timestamp(epoch_us(request_ts)), '%d/%m/%Y %H:%M:%S') AS date_of_query,
    yearly_return, mean_price, min_price, max_price, stddev_price
FROM served_requests
WHERE kind = 'check' AND reason IS NULL
