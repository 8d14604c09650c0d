SELECT topic_name, partition_id, count(*) AS message_count,
       count(*) - count(body) AS corrupt_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, max(sent_at) AS last_sent_at
FROM $messages
GROUP BY topic_name, partition_id
