WITH subjects AS (
    SELECT i.*, m.model_id
    FROM $valid_inputs i
    ASOF LEFT JOIN (SELECT saved_at, max(model_id) AS model_id FROM saved_models GROUP BY 1) m
      ON i.sent_at >= m.saved_at
)
SELECT partition_id, msg_offset, key_text AS msg_key, model_id, probability, predicted
FROM $scored_subjects
