WITH kept AS (
    SELECT * FROM $displayed_results
    WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msg_key ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) <= 50
)
SELECT key_text AS msg_key,
       row_number() OVER (PARTITION BY kept.msg_key
                          ORDER BY sent_at, partition_id, msg_offset)::INTEGER - 1 AS series_no,
       partition_id, msg_offset, predicted, probability, actual,
       (probability > 0.5)::INTEGER AS above_threshold
FROM kept
