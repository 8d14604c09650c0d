SELECT partition_id, msg_offset, key_text AS msg_key,
       CASE WHEN body IS NULL THEN 'corrupt' WHEN is_valid THEN 'valid'
            ELSE 'invalid_features' END AS status,
       age, anaemia, creatinine_phosphokinase, diabetes, ejection_fraction, high_blood_pressure,
       platelets, serum_creatinine, serum_sodium, sex, smoking, follow_up_days, death_event
FROM $inputs
