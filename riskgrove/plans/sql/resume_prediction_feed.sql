SELECT partition_id, msg_offset, id, predicted, probability, actual
FROM $displayed_results
LEFT JOIN (SELECT * FROM $positions WHERE reader_name = 'monitor') USING (partition_id)
WHERE coalesce(msg_offset >= next_offset, true)
