WITH checked AS (
    SELECT record_id, death_event,
           [names[n] FOR n IN range(1, 12) IF NOT coalesce(isfinite(features[n]), false)] AS missing
    FROM (
        SELECT *, $feature_names AS names,
               [age, anaemia, creatinine_phosphokinase, diabetes, ejection_fraction,
                high_blood_pressure, platelets, serum_creatinine, serum_sodium, sex,
                smoking]::DOUBLE[] AS features
        FROM clinical_records
    )
)
SELECT record_id,
       CASE WHEN len(missing) > 0 THEN 'invalid_features' WHEN death_event IS NULL THEN 'no_label'
            WHEN death_event NOT IN (0, 1) THEN 'bad_label' END AS reason,
       missing AS missing_features, len(missing) = 0 AS can_score
FROM checked
WHERE reason IS NOT NULL
