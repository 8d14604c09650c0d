WITH sent AS (
    SELECT * FROM $valid_inputs
    QUALIFY row_number() OVER (
        PARTITION BY msg_key, sent_at ORDER BY partition_id DESC, msg_offset DESC) = 1
)
SELECT r.partition_id, r.msg_offset, r.sent_at, i.partition_id AS input_partition_id,
       i.msg_offset AS input_offset, epoch_us(r.sent_at) - epoch_us(i.sent_at) AS latency_us
FROM $results r
ASOF LEFT JOIN sent i ON r.msg_key = i.msg_key AND r.sent_at >= i.sent_at
