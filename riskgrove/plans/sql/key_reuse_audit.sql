SELECT key_text AS msg_key, count(*) AS message_count, count(DISTINCT features) AS distinct_records,
       count(DISTINCT partition_id) AS partition_count, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at,
       if(count(DISTINCT features) = 1, 'replayed', 'reused') AS reuse_kind
FROM $valid_inputs i
WHERE i.msg_key IS NOT NULL
GROUP BY i.msg_key, key_text
HAVING count(*) > 1
