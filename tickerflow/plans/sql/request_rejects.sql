-- uses: served_requests
SELECT request_id, http_method, url_path, reason FROM served_requests WHERE reason IS NOT NULL
