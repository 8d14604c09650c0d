SELECT partition_id, msg_offset, key_text AS msg_key, sent_at,
       if(probability > 0.5, 'up', 'down') AS direction,
       lag(probability) OVER (PARTITION BY r.msg_key
                              ORDER BY sent_at, partition_id, msg_offset) AS previous_probability,
       probability
FROM $scored_results r
WHERE r.msg_key IS NOT NULL
QUALIFY (previous_probability > 0.5) <> (probability > 0.5)
