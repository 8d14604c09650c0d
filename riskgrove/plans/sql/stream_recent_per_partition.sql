WITH kept AS (
    SELECT * FROM $displayed_results
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset DESC) <= 50
)
SELECT partition_id,
       row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset)::INTEGER - 1 AS series_no,
       msg_offset, id, predicted, probability, actual
FROM kept
