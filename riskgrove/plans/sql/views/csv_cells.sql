-- The cells of every data line.
SELECT file_name, [
    trim(regexp_replace(trim(cell, ' '), '^"(.*)"$', '\1'), ' ')
    FOR cell IN regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1)
] AS cells
FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM record_csv_lines)
WHERE line_no > 1 AND line <> ''
