SELECT DISTINCT
    CAST(strftime(clock, '%H%M%S') AS INTEGER) AS time_id, CAST(hour(clock) AS INTEGER) AS hour,
    CAST(minute(clock) AS INTEGER) AS minute, CAST(second(clock) AS INTEGER) AS second,
    strftime(clock, '%H:%M:%S') AS full_time
FROM (SELECT ingestion_timestamp AT TIME ZONE 'UTC' AS clock FROM loaded_prices)
