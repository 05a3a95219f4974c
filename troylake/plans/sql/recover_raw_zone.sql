WITH valid AS (
    SELECT
        file_path, event_date, price AS gold_price, currency,
        first(file_path) OVER (PARTITION BY event_date, price, currency ORDER BY landed_at, file_path) AS loaded_from
    FROM decoded_files
    WHERE status = 'ok' AND event_date IS NOT NULL AND price > 0
)
SELECT
    file_path,
    CASE WHEN status = 'malformed' THEN 'quarantined' WHEN status <> 'ok' THEN status
        WHEN loaded_from IS NULL THEN 'invalid' WHEN loaded_from = file_path THEN 'loaded'
        ELSE 'duplicate' END AS outcome,
    valid.* EXCLUDE (file_path)
FROM decoded_files LEFT JOIN valid USING (file_path)
