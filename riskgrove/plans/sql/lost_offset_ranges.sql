SELECT topic_name, partition_id, msg_offset + 1 AS first_lost,
       lead(msg_offset) OVER arrival - 1 AS last_lost,
       lead(msg_offset) OVER arrival - msg_offset - 1 AS lost_count,
       sent_at AS before_at, lead(sent_at) OVER arrival AS after_at
FROM $messages
WINDOW arrival AS (PARTITION BY topic_name, partition_id ORDER BY msg_offset)
QUALIFY lost_count > 0
