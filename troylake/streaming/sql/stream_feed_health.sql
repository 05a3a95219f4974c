SELECT
    time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, count(*) AS messages,
    CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes,
    count(*) - count(document) AS malformed, count(document) - count(event_date) FILTER (price > 0) AS invalid,
    count(event_date) FILTER (price > 0) AS valid
FROM decoded_messages
GROUP BY hour_start
