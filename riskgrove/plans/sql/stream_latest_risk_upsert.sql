SELECT key_text AS msg_key, partition_id, msg_offset, sent_at, probability,
       coalesce(predicted, 0) AS predicted, actual
FROM $scored_results r
WHERE r.msg_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY r.msg_key ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1
