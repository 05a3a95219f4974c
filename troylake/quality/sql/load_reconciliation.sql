WITH raw AS (
    SELECT 'quotes' AS input_name, price, event_date, 1 AS one FROM dated_quotes
    UNION ALL
    SELECT 'history', gold_price, event_date, 1 FROM history_lines
),
kept AS (
    SELECT 'quotes' AS input_name, count(*) AS rows_kept FROM live_observations
    UNION ALL
    SELECT 'history', count(*) FROM history_observations
)
SELECT
    input_name, count(one) AS rows_read, count(one) FILTER (price IS NULL) AS no_price,
    count(one) FILTER (price <= 0) AS not_positive, count(one) FILTER (price > 0 AND event_date IS NULL) AS no_date,
    count(event_date) FILTER (price > 0) - rows_kept AS duplicates, rows_kept
FROM kept
LEFT JOIN raw USING (input_name)
GROUP BY input_name, rows_kept
