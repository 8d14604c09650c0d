WITH grid AS (
    SELECT *, $current_model_id AS model_id
    FROM (
        SELECT 'ejection_fraction' AS name, unnest([20, 30, 40, 50, 60])::DOUBLE AS set_value
        UNION ALL
        SELECT 'serum_creatinine', unnest([0.5, 1, 1.5, 2, 4])::DOUBLE
    ) JOIN $fields USING (name)
), subjects AS (
    SELECT name, set_value, model_id,
           [if(k = place, set_value, r.features[k]) FOR k IN range(1, 12)] AS features
    FROM (SELECT *, $current_model_id AS model_id FROM $complete_records) r
    JOIN grid USING (model_id)
)
SELECT name AS feature_name, set_value, count(probability) AS record_count,
       avg(probability) AS mean_probability, count(*) FILTER (predicted = 1) AS above_threshold
FROM grid LEFT JOIN $scored_subjects USING (name, set_value)
GROUP BY name, set_value
