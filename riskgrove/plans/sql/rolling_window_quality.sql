SELECT *, correct / nullif(labelled, 0) AS accuracy
FROM (
    SELECT partition_id, msg_offset, (count(*) OVER recent)::INTEGER AS window_size,
           avg(probability) OVER recent AS mean_probability,
           (count(*) FILTER (probability > 0.5) OVER recent)::INTEGER AS above_threshold,
           (count(*) FILTER (actual IN (0, 1)) OVER recent)::INTEGER AS labelled,
           (count(*) FILTER (actual = (probability > 0.5)::INTEGER) OVER recent)::INTEGER AS correct
    FROM $scored_results
    WINDOW recent AS (ORDER BY sent_at, partition_id, msg_offset ROWS 49 PRECEDING)
)
