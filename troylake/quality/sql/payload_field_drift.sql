WITH sound AS (
    SELECT *, count(*) OVER (PARTITION BY received_month) AS month_messages
    FROM (
        SELECT *, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS received_month
        FROM decoded_messages
        WHERE NOT malformed
    )
),
fields AS (
    SELECT *, json_type(document, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(document))) AS field_name FROM sound)
)
SELECT
    received_month, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, count(*) / max(month_messages) AS share,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields
GROUP BY ALL
