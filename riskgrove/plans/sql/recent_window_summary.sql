WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY partition_id) AS total_results
    FROM $displayed_results
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset DESC) <= 50
)
SELECT partition_id, total_results, count(*)::INTEGER AS window_size,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(actual)::INTEGER AS actual_count, count(actual) > 0 AS any_actual,
       count(*) FILTER (predicted = 1)::INTEGER AS predicted_positive,
       avg(probability) AS mean_probability
FROM kept
GROUP BY partition_id, total_results
