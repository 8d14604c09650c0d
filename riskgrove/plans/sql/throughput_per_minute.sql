WITH minutes AS (
    SELECT to_timestamp(floor(epoch_us(sent_at) / 60000000) * 60) AS minute_start,
           count(*) FILTER (is_input) AS input_count,
           count(*) FILTER (NOT is_input) AS output_count,
           coalesce(sum(octet_length(msg_value)) FILTER (is_input), 0)::BIGINT AS input_bytes,
           coalesce(sum(octet_length(msg_value)) FILTER (NOT is_input), 0)::BIGINT AS output_bytes
    FROM (SELECT *, topic_name = 'record_messages' AS is_input FROM $messages)
    GROUP BY 1
)
SELECT *, (sum(input_count) OVER (ORDER BY minute_start))::BIGINT AS input_total,
       (sum(output_count) OVER (ORDER BY minute_start))::BIGINT AS output_total
FROM minutes
