-- uses: histories
SELECT fetch_id, pos, stock_name, fetched_at, is_latest, seconds = floor(seconds) AS is_whole_date,
    CASE WHEN seconds >= -2208988800 AND seconds < 4102444800 THEN to_timestamp(floor(seconds)) END AS bar_ts,
    CASE WHEN json_type(bar, '$.open') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (bar -> '$.open')::DOUBLE END
        AS open_price,
    CASE WHEN json_type(bar, '$.close') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (bar -> '$.close')::DOUBLE END
        AS close_price,
    CASE WHEN json_type(bar, '$.adjclose') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (bar -> '$.adjclose')::DOUBLE END
        AS adjclose
FROM (
    SELECT *,
        CASE WHEN json_type(bar, '$.date') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (bar -> '$.date')::DOUBLE END
            AS seconds
    FROM (
        SELECT fetch_id, stock_name, fetched_at, is_latest,
            unnest(elements) AS bar, unnest(range(len(elements)))::INT AS pos
        FROM histories
    )
)
