WITH subjects AS (
    SELECT *, unnest((SELECT list(model_id) FROM saved_models)) AS model_id FROM $usable_records
), cases AS MATERIALIZED (
    SELECT model_id AS cohort, probability, predicted, death_event AS actual,
           max(predicted) FILTER (model_id = $current_model_id)
               OVER (PARTITION BY record_id) AS served
    FROM $scored_subjects
)
SELECT m.model_id, m.model_id = $current_model_id AS is_current, count(actual) AS record_count, auc,
       avg((predicted = actual)::INTEGER) AS accuracy,
       avg((probability - actual) ** 2) AS brier_score,
       count(*) FILTER (predicted <> served) AS class_changes
FROM saved_models m LEFT JOIN cases c ON c.cohort = m.model_id LEFT JOIN $auc USING (cohort)
GROUP BY m.model_id, auc
