WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY msg_key) AS result_count
    FROM $scored_results
    WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msg_key ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1
)
SELECT row_number() OVER (ORDER BY probability DESC, latest.msg_key)::INTEGER AS risk_rank,
       key_text AS msg_key, probability, sent_at, result_count
FROM latest
QUALIFY risk_rank <= 100
