-- uses: topic_trades
SELECT stock_name, epoch_ms(floor(transaction_timestamp)::BIGINT)::DATE AS trade_day,
    count(*) FILTER (event_type LIKE '%buy%') AS buys,
    count(*) FILTER (event_type LIKE '%sell%') AS sells,
    coalesce(sum(quantity) FILTER (event_type LIKE '%buy%'), 0)::BIGINT AS shares_bought,
    coalesce(sum(quantity) FILTER (event_type LIKE '%sell%'), 0)::BIGINT AS shares_sold
FROM topic_trades
WHERE stock_name IS NOT NULL
    AND transaction_timestamp >= 946684800000 AND transaction_timestamp < 4102444800000
GROUP BY ALL
HAVING buys + sells > 0
