WITH columns AS (
    SELECT file_name, unnest(range(1, 14))::INTEGER AS place
    FROM (SELECT DISTINCT file_name FROM record_csv_lines)
), cell_values AS (
    SELECT c.file_name, place, l.cells[place] AS cell, nullif(l.cells[place], '') AS filled
    FROM columns c
    LEFT JOIN $csv_cells l ON l.file_name = c.file_name AND len(l.cells) = 13
)
SELECT file_name, place AS column_no, name AS column_name,
       CASE WHEN count(filled) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(filled, '[+-]?[0-9]+'))
             AND count(try_cast(filled AS INTEGER)) = count(filled) THEN 'int'
            WHEN bool_and(regexp_full_match(filled, '[+-]?[0-9]+'))
             AND count(try_cast(filled AS BIGINT)) = count(filled) THEN 'bigint'
            WHEN bool_and(regexp_full_match(
                filled, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS line_count, count(cell) - count(filled) AS empty_cells
FROM cell_values JOIN $fields USING (place)
GROUP BY file_name, place, name
