WITH kept AS (
    SELECT *, count(*) OVER () AS total_results
    FROM $displayed_results
    ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC
    LIMIT 50
)
SELECT row_number() OVER (ORDER BY sent_at, partition_id, msg_offset)::INTEGER - 1 AS series_no,
       partition_id, msg_offset, id, predicted, probability, actual,
       (probability > 0.5)::INTEGER AS above_threshold, total_results,
       count(actual) OVER () > 0 AS any_actual
FROM kept
