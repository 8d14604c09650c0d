WITH subjects AS (SELECT *, $current_model_id AS model_id FROM $complete_records)
SELECT record_id, follow_up_days, raw_0, raw_1, probability, predicted, death_event AS actual
FROM $scored_subjects
