WITH gaps AS (
    SELECT hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER (ORDER BY hour) AS gap_end
    FROM (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, landed_at) AS hour FROM decoded_files WHERE status = 'ok')
    QUALIFY gap_end > gap_start
)
SELECT
    gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 3600000000 AS missed_hours,
    count(file_path) AS unusable_files
FROM gaps
LEFT JOIN quote_files ON landed_at >= gap_start AND landed_at < gap_end
GROUP BY gap_start, gap_end
