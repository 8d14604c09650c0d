WITH counts AS (
    SELECT key_text AS msg_key, count(is_valid) AS input_count,
           count(*) FILTER (is_valid) AS valid_count, count(*) - count(is_valid) AS result_count
    FROM (
        SELECT msg_key AS key_bytes, key_text, is_valid FROM $inputs
        UNION ALL
        SELECT msg_key, key_text, NULL FROM $results
    )
    GROUP BY key_bytes, key_text
)
SELECT *, CASE WHEN result_count < valid_count THEN 'missing' WHEN valid_count = 0 THEN 'orphan'
               ELSE 'surplus' END AS status
FROM counts
WHERE result_count <> valid_count
