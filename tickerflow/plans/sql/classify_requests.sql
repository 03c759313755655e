-- uses: routed_requests
SELECT request_id, kind, stock_name, quantity FROM routed_requests
