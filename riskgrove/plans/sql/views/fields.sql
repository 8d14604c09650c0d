-- The fields of a record in order; the first eleven are the features.
SELECT unnest(names) AS name, generate_subscripts(names, 1)::INTEGER AS place
FROM (
    SELECT ['age', 'anaemia', 'creatinine_phosphokinase', 'diabetes', 'ejection_fraction',
            'high_blood_pressure', 'platelets', 'serum_creatinine', 'serum_sodium', 'sex',
            'smoking', 'time', 'DEATH_EVENT'] AS names
)
