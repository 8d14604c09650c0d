WITH held AS (
    SELECT *, if(topic_name = 'record_messages', 'scorer', 'monitor') AS reader_name FROM $messages
)
SELECT reader_name, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS pending_messages,
       min(sent_at) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_pending_at,
       greatest(coalesce(min(msg_offset) - next_offset, 0), 0) AS expired_offsets
FROM held LEFT JOIN $positions USING (reader_name, partition_id)
GROUP BY reader_name, partition_id, next_offset
