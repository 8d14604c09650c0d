-- Every message with the readable fields of either topic.
WITH numbered AS (
    SELECT *, [
        CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END
        FOR v IN json_extract(body, [
            'age', 'anaemia', 'creatinine_phosphokinase', 'diabetes', 'ejection_fraction',
            'high_blood_pressure', 'platelets', 'serum_creatinine', 'serum_sodium', 'sex',
            'smoking', 'time', 'DEATH_EVENT', 'predicted_death_event', 'death_probability',
            'actual_death_event'])
    ] AS doubles
    FROM $messages
), typed AS (
    SELECT *, [CASE WHEN x = floor(x) THEN try_cast(x AS INTEGER) END FOR x IN doubles] AS ints
    FROM numbered
)
SELECT * EXCLUDE (doubles, ints), json_extract_string(body, 'id') AS id,
       doubles[1] AS age, ints[2] AS anaemia, ints[3] AS creatinine_phosphokinase,
       ints[4] AS diabetes, ints[5] AS ejection_fraction, ints[6] AS high_blood_pressure,
       doubles[7] AS platelets, doubles[8] AS serum_creatinine, ints[9] AS serum_sodium,
       ints[10] AS sex, ints[11] AS smoking, ints[12] AS follow_up_days, ints[13] AS death_event,
       ints[14] AS predicted, doubles[15] AS probability, ints[16] AS actual,
       [age, anaemia, creatinine_phosphokinase, diabetes, ejection_fraction, high_blood_pressure,
        platelets, serum_creatinine, serum_sodium, sex, smoking]::DOUBLE[] AS features
FROM typed
