SELECT *, count(*) OVER () AS row_count FROM exported_lines ORDER BY delivery_id, line_no LIMIT 10
