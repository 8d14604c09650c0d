SELECT log_no, partition_id, msg_offset,
       printf('[%d] Record %s: Predicted=%s, Probability=%.3f, Actual=%s', log_no,
              coalesce(id, 'N/A'), coalesce(predicted::VARCHAR, 'None'),
              coalesce(probability, 0), coalesce(actual::VARCHAR, 'N/A')) AS log_line
FROM (
    SELECT *, row_number() OVER (ORDER BY sent_at, partition_id, msg_offset) AS log_no
    FROM $results
)
