WITH instants AS (
    SELECT currency, event_ts, max(price) AS price FROM ticks GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY event_ts)
        - row_number() OVER (PARTITION BY currency, price ORDER BY event_ts) AS run
    FROM instants
)
SELECT
    currency, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY currency ORDER BY min(event_ts)) AS valid_to,
    max(event_ts) AS last_seen, price, count(*) AS instants
FROM runs
GROUP BY currency, price, run
