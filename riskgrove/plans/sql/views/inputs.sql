SELECT *, list_count(features) = 11 AS is_valid
FROM $decoded_messages
WHERE topic_name = 'record_messages'
