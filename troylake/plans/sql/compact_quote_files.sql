SELECT file_path, landed_at, strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS landed_month, body
FROM quote_files
WHERE ends_with(file_path, '.json')
