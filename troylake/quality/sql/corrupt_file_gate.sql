SELECT
    status, count(file_path) AS file_count, min(file_path) AS first_path,
    NOT EXISTS (SELECT 1 FROM decoded_files AS f WHERE f.status = 'malformed') AS load_allowed
FROM (VALUES ('ignored'), ('empty'), ('malformed'), ('ok')) AS statuses (status)
LEFT JOIN decoded_files USING (status)
GROUP BY status
