WITH cells AS (
    SELECT death_event, unnest(range(1, 14)) AS place,
           unnest([CASE WHEN isfinite(x) THEN x END FOR x IN [
               age, anaemia, creatinine_phosphokinase, diabetes, ejection_fraction,
               high_blood_pressure, platelets, serum_creatinine, serum_sodium, sex, smoking,
               follow_up_days, death_event]::DOUBLE[]]) AS x
    FROM clinical_records
)
SELECT if(name = 'time', 'follow_up_days', lower(name)) AS column_name,
       count(c.place) AS row_count, count(c.place) - count(x) AS missing_count,
       count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       avg(x) FILTER (death_event = 0) AS mean_negative,
       avg(x) FILTER (death_event = 1) AS mean_positive
FROM $fields f LEFT JOIN cells c ON c.place = f.place
GROUP BY name
