SELECT stock_name, call_frequency,
    call_frequency / nullif(sum(call_frequency) OVER (), 0) AS call_share,
    rank() OVER (ORDER BY call_frequency DESC) AS place
FROM (SELECT stock_name, count(stock_name) AS call_frequency FROM stock_calls GROUP BY ALL)
