WITH subjects AS (
    SELECT *, $current_model_id AS model_id FROM $complete_records ORDER BY record_id LIMIT 10
)
SELECT record_id, death_event AS label, predicted, [1 - probability, probability] AS probabilities
FROM $scored_subjects
