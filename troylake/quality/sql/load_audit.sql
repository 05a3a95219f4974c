SELECT
    load_date, source, count(DISTINCT ingestion_timestamp) AS loads, count(*) AS rows_loaded,
    count(*) FILTER (load_date - event_date > 7) AS late_rows,
    min(event_date) AS first_date, max(event_date) AS last_date
FROM (SELECT *, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_date FROM loaded_prices)
GROUP BY load_date, source
