SELECT stock_name, count(stock_name) AS call_frequency
FROM stock_calls
GROUP BY ALL
ORDER BY call_frequency DESC, stock_name NULLS LAST
LIMIT 1
