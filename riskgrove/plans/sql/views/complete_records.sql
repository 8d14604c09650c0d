-- The records with eleven finite features, which are also given as one list.
SELECT *
FROM (
    SELECT *, [age, anaemia, creatinine_phosphokinase, diabetes, ejection_fraction,
               high_blood_pressure, platelets, serum_creatinine, serum_sodium, sex,
               smoking]::DOUBLE[] AS features
    FROM clinical_records
)
WHERE len([x FOR x IN features IF isfinite(x)]) = 11
