WITH subjects AS (
    SELECT *, unnest((SELECT list(model_id) FROM saved_models)) AS model_id FROM $complete_records
)
SELECT model_id, record_id, probability, predicted, num_trees AS loaded_trees
FROM $scored_subjects JOIN saved_models USING (model_id)
