SELECT file_id, line_no, column_no, heading AS currency, day_of(date_cell) AS event_date, number_of(cell) AS price
FROM (SELECT *, cells[1] AS date_cell, cells[column_no] AS cell FROM csv_columns JOIN csv_lines USING (file_id))
WHERE line_no > 0 AND column_no > 1
