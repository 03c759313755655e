-- uses: sided_trades
SELECT side, extreme,
    (row_number() OVER (PARTITION BY side, extreme ORDER BY price * direction, stock_name NULLS LAST))::INT AS place,
    stock_name, price
FROM (
    SELECT *, unnest(['highest', 'lowest']) AS extreme, unnest([-1, 1]) AS direction
    FROM sided_trades
    WHERE isfinite(price)
)
QUALIFY place <= 5
