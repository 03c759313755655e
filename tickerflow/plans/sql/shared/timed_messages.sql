-- uses: judged_messages
SELECT topic, broker_ts, millis
FROM (SELECT *, if(topic = 'stock_call', query_timestamp, transaction_timestamp) AS millis FROM judged_messages)
WHERE millis >= 946684800000 AND millis < 4102444800000
