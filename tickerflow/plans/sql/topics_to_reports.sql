-- uses: topic_checks, topic_trades
WITH trades AS (
    SELECT 'purchased' AS verb, 'purchase' AS noun, * FROM topic_trades WHERE event_type LIKE '%buy%'
    UNION ALL
    SELECT 'sold', 'sale', * FROM topic_trades WHERE event_type LIKE '%sell%'
), volumes AS (
    SELECT verb, stock_name, sum(quantity)::BIGINT AS total, avg(price / nullif(quantity, 0)) AS mean
    FROM trades
    GROUP BY ALL
), entries AS (
    SELECT 'most_checked' AS report_name, stock_name, count(stock_name) AS total, NULL::DOUBLE AS price_per_stock,
        total::DOUBLE AS score, true AS greatest_first
    FROM topic_checks
    GROUP BY stock_name
    UNION ALL
    SELECT unnest(['most_', 'least_']) || verb, stock_name, total, mean, total, unnest([true, false])
    FROM volumes
    UNION ALL
    SELECT unnest(['highest_', 'lowest_']) || noun || '_price', stock_name, NULL,
        price / nullif(quantity, 0), price / nullif(quantity, 0), unnest([true, false])
    FROM trades
)
SELECT report_name,
    (row_number() OVER (
        PARTITION BY report_name
        ORDER BY if(greatest_first, score, NULL) DESC NULLS LAST, score NULLS LAST, stock_name NULLS LAST
    ))::INT AS place,
    stock_name, total, price_per_stock
FROM entries
QUALIFY place <= if(report_name = 'most_checked', 1, 5)
