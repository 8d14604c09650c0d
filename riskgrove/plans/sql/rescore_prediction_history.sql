WITH subjects AS (
    SELECT partition_id, msg_offset, key_text, features, probability AS old_probability,
           $current_model_id AS model_id
    FROM $scored_results
    WHERE list_count(features) = 11
)
SELECT partition_id, msg_offset, key_text AS msg_key, old_probability,
       probability AS new_probability,
       CASE WHEN probability > 0.5 AND old_probability <= 0.5 THEN 'raised'
            WHEN probability <= 0.5 AND old_probability > 0.5 THEN 'lowered'
            ELSE 'same' END AS class_change
FROM $scored_subjects
