SELECT
    currency, previous_date AS last_seen, event_date AS next_seen,
    CAST(len([d FOR d IN range(previous_date + 1, event_date, INTERVAL 1 DAY) IF isodow(d) <= 5]) AS INTEGER)
        AS missing_weekdays
FROM daily
WHERE missing_weekdays > 0
