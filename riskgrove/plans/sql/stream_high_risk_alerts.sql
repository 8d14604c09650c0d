SELECT partition_id, msg_offset, coalesce(id, 'N/A') AS id, sent_at, probability, actual
FROM $scored_results
WHERE probability > 0.5
