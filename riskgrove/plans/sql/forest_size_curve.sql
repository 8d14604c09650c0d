WITH subjects AS (
    SELECT *, $current_model_id AS model_id FROM $usable_records
), sizes AS (
    SELECT model_id, unnest([k FOR k IN [1, 5, 10, 20, 50] IF k < num_trees] || [num_trees]) cohort
    FROM saved_models WHERE model_id = $current_model_id
), means AS (
    SELECT cohort, features, round_even(avg(share), 9) AS probability
    FROM $leaves JOIN sizes USING (model_id)
    WHERE tree_no < cohort
    GROUP BY cohort, features
), cases AS MATERIALIZED (
    SELECT cohort, probability, death_event AS actual,
           arg_max(probability, cohort) OVER (PARTITION BY record_id) AS of_all_trees
    FROM means JOIN subjects USING (features)
)
SELECT cohort AS tree_count, auc, avg((probability - actual) ** 2) AS brier_score,
       count(*) FILTER ((probability > 0.5) <> (of_all_trees > 0.5)) AS class_changes
FROM sizes LEFT JOIN cases USING (cohort) LEFT JOIN $auc USING (cohort)
GROUP BY cohort, auc
