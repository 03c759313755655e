-- uses: routed_requests, fetch_figures
SELECT r.*, f.* EXCLUDE (stock_name)
FROM routed_requests r
ASOF LEFT JOIN (
    SELECT * FROM fetch_figures
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY stock_name, fetched_at)
) f ON f.stock_name = r.stock_name AND f.fetched_at <= r.request_ts
