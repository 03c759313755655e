SELECT url_path, count(*) AS requests FROM http_requests WHERE url_path IS NOT NULL GROUP BY ALL
