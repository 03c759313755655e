-- uses: histories, listed_bars
SELECT h.fetch_id, h.stock_name, h.fetched_at, h.is_latest, h.is_object, len(h.elements) AS listed,
    count(adjclose) AS bar_count,
    max(open_price) FILTER (pos = 0) AS buy_price,
    max(close_price) FILTER (pos = 0) AS sell_price,
    arg_min(adjclose, pos) AS recent_price,
    arg_max(adjclose, pos) AS oldest_price,
    (arg_min(adjclose, pos) - arg_max(adjclose, pos)) / nullif(arg_max(adjclose, pos), 0) AS yearly_return,
    avg(adjclose) AS mean_price,
    min(adjclose) AS min_price,
    max(adjclose) AS max_price,
    stddev_pop(adjclose) AS stddev_price
FROM histories h LEFT JOIN listed_bars b ON b.fetch_id = h.fetch_id
GROUP BY ALL
