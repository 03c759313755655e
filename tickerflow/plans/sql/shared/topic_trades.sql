-- uses: judged_messages
SELECT * FROM judged_messages WHERE topic = 'stock_operation' AND outcome = 'kept'
