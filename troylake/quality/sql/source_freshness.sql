SELECT
    *,
    CAST(len([d FOR d IN range(last_date + 1, DATE '2024-04-02', INTERVAL 1 DAY) IF isodow(d) <= 5]) AS INTEGER)
        AS weekdays_behind,
    weekdays_behind > 2 AS stale
FROM (
    SELECT source, currency, max(event_date) AS last_date, max(ingestion_timestamp) AS last_loaded_at
    FROM usable
    WHERE ingestion_timestamp <= TIMESTAMPTZ '2024-04-02 00:05:07Z' AND event_date <= DATE '2024-04-02'
    GROUP BY source, currency
)
