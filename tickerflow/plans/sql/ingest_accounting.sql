-- uses: judged_messages
SELECT topic, partition_id, count(*) AS message_count,
    count(*) FILTER (outcome = 'kept') AS kept,
    count(*) FILTER (outcome = 'filtered') AS filtered,
    count(*) FILTER (outcome NOT IN ('kept', 'filtered')) AS rejected,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets
FROM judged_messages
GROUP BY ALL
