-- Each lot is a range of share numbers, and two lots pair on the numbers that they have in common.
WITH lots AS (
    SELECT host, user_agent, stock_name, starts_with(event_type, 'buy_') AS is_buy, price, quantity,
        transaction_timestamp AS millis,
        sum(quantity) OVER (
            PARTITION BY host, user_agent, stock_name, starts_with(event_type, 'buy_')
            ORDER BY transaction_timestamp, price ROWS UNBOUNDED PRECEDING
        ) AS last_share
    FROM (FROM stock_operations UNION ALL FROM operation_history)
    WHERE host IS NOT NULL AND user_agent IS NOT NULL AND stock_name IS NOT NULL
        AND quantity > 0 AND price > 0 AND isfinite(price)
        AND transaction_timestamp >= 946684800000 AND transaction_timestamp < 4102444800000
        AND regexp_matches(event_type, '^(buy|sell)_')
), pairs AS (
    SELECT host, user_agent, stock_name, sum(shares) AS matched,
        sum(shares * paid) AS cost, sum(shares * received) AS proceeds, sum(shares * days) / sum(shares) AS holding_days
    FROM (
        SELECT host, user_agent, stock_name, b.price AS paid, s.price AS received,
            abs(b.millis - s.millis) / 86400000 AS days,
            least(b.last_share, s.last_share) - greatest(b.last_share - b.quantity, s.last_share - s.quantity) AS shares
        FROM (FROM lots WHERE is_buy) b JOIN (FROM lots WHERE NOT is_buy) s USING (host, user_agent, stock_name)
    )
    WHERE shares > 0
    GROUP BY ALL
)
SELECT host, user_agent, stock_name,
    coalesce(matched, 0)::BIGINT AS matched_shares,
    coalesce(p.cost, 0) AS cost,
    coalesce(p.proceeds, 0) AS proceeds,
    p.proceeds / p.cost AS gain_ratio,
    holding_days,
    sum(if(is_buy, quantity, -quantity))::BIGINT AS open_shares,
    sum(unpaired * price) / nullif(sum(unpaired), 0) AS open_mean_price
FROM (
    SELECT *, greatest(least(quantity, last_share - coalesce(matched, 0)), 0) AS unpaired
    FROM lots LEFT JOIN pairs USING (host, user_agent, stock_name)
) p
GROUP BY ALL
