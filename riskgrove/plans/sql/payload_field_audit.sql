WITH field_values AS (
    SELECT name, json_type(body, name) AS kind, try_cast(json_extract(body, name) AS DOUBLE) AS x
    FROM (
        SELECT body, unnest((SELECT list(name) FROM $fields)) AS name
        FROM $messages
        WHERE topic_name = 'record_messages' AND body IS NOT NULL
    )
), verdicts AS (
    SELECT name,
           CASE WHEN coalesce(kind, 'NULL') = 'NULL' THEN 'absent'
                WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR NOT isfinite(x)
                THEN 'not_number'
                WHEN name IN ('age', 'platelets', 'serum_creatinine') THEN 'plain'
                WHEN x <> floor(x) OR try_cast(x AS INTEGER) IS NULL THEN 'not_int'
                WHEN kind = 'DOUBLE' THEN 'int_as_decimal'
                ELSE 'plain' END AS verdict
    FROM field_values
)
SELECT name AS field_name, count(*) FILTER (verdict = 'absent') AS absent_count,
       count(*) FILTER (verdict = 'not_number') AS not_number_count,
       count(*) FILTER (verdict = 'not_int') AS not_int_count,
       count(*) FILTER (verdict = 'int_as_decimal') AS int_as_decimal_count,
       count(*) FILTER (verdict = 'plain') AS plain_count
FROM $fields LEFT JOIN verdicts USING (name)
GROUP BY name
