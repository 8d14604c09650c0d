-- Both topics. body is the value if that is a JSON object.
SELECT *, decode(msg_key, 'replace') AS key_text,
       CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS body
FROM (
    SELECT *, decode(msg_value, 'replace') AS value_text
    FROM (
        SELECT 'record_messages' AS topic_name, * FROM record_messages
        UNION ALL
        SELECT 'prediction_messages', * FROM prediction_messages
    )
)
