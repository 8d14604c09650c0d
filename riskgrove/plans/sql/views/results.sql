SELECT * FROM $decoded_messages WHERE topic_name = 'prediction_messages' AND body IS NOT NULL
