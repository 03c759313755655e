SELECT fetch_id, stock_name, fetched_at,
    coalesce(json_type(document) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(document, '$.prices') = 'ARRAY' THEN json_extract(document, '$.prices[*]') ELSE [] END
        AS elements,
    row_number() OVER (PARTITION BY stock_name ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_latest
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM price_payloads)
