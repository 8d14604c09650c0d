SELECT partition_id, msg_offset, key_text AS msg_key, sent_at
FROM $valid_inputs i
WHERE i.msg_key IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM $results r
    WHERE r.msg_key = i.msg_key AND epoch_us(r.sent_at) - epoch_us(i.sent_at) BETWEEN 0 AND 4999999
)
