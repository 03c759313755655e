-- uses: judged_messages
SELECT topic, partition_id, msg_offset, broker_ts, msg_value, outcome AS reason
FROM judged_messages
WHERE outcome NOT IN ('kept', 'filtered')
