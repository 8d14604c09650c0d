SELECT partition_id, msg_offset, make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
       key_text AS msg_key, body IS NULL AS is_corrupt, id, age, anaemia, creatinine_phosphokinase,
       diabetes, ejection_fraction, high_blood_pressure, platelets, serum_creatinine, serum_sodium,
       sex, smoking, follow_up_days, predicted AS predicted_death_event,
       probability AS death_probability, actual AS actual_death_event
FROM $decoded_messages
WHERE topic_name = 'prediction_messages'
