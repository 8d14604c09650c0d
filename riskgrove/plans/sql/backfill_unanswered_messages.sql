WITH subjects AS (
    SELECT *, $current_model_id AS model_id
    FROM $valid_inputs i
    ANTI JOIN $results r ON r.msg_key IS NOT DISTINCT FROM i.msg_key AND r.features = i.features
)
SELECT partition_id, msg_offset, key_text AS msg_key, probability, predicted, death_event AS actual
FROM $scored_subjects
