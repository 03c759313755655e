SELECT *,
    CASE
        WHEN http_method IN ('GET', 'HEAD') AND url_path = '/' THEN 'default'
        WHEN http_method IN ('GET', 'HEAD') AND regexp_full_match(url_path, '/[^/]+') THEN 'check'
        WHEN http_method = 'POST' AND regexp_full_match(url_path, '/[^/]+/[^/]+/[^/]+') THEN
            CASE WHEN segments[3] NOT IN ('buy', 'sell') THEN 'bad_action'
                WHEN number IS NULL THEN 'bad_quantity'
                ELSE segments[3] END
        ELSE 'no_route'
    END AS kind,
    CASE WHEN kind NOT IN ('default', 'no_route') THEN segments[2] END AS stock_name,
    CASE WHEN kind IN ('buy', 'sell') THEN number END AS quantity,
    epoch_us(request_ts) / 1000 AS millis,
    headers['Accept'] AS accept,
    headers['Content-Length'] AS content_length,
    headers['Content-Type'] AS content_type,
    headers['Host'] AS host,
    headers['User-Agent'] AS user_agent
FROM (
    SELECT *, string_split(url_path, '/') AS segments,
        CASE WHEN regexp_full_match(segments[4], ' *[+-]?[0-9]+ *') THEN try_cast(segments[4] AS INT) END AS number
    FROM http_requests
)
