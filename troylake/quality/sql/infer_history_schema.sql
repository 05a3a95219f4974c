SELECT
    file_id, column_no, coalesce(heading, if(column_no = 1, 'Date', NULL)) AS column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (regexp_full_match(cell, '[[:space:]]*[+-]?\d+[[:space:]]*')) THEN 'integer'
        WHEN count(number_of(cell)) THEN 'double'
        WHEN count(day_of(cell)) THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(line_no) AS row_count, count(line_no) - count(cell) AS null_count
FROM (
    SELECT c.*, line_no, cells[column_no] AS cell
    FROM csv_columns AS c
    LEFT JOIN csv_lines AS l ON l.file_id = c.file_id AND line_no > 0
)
GROUP BY file_id, column_no, heading
