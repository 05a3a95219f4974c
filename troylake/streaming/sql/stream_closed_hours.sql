WITH placed AS (
    SELECT DISTINCT
        quote_id, currency, price, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start,
        received_at < hour_start + INTERVAL 2 HOUR AS on_time
    FROM dated_quotes
    WHERE event_ts IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT
    currency, hour_start, avg(price) FILTER (on_time) AS avg_price,
    count(*) FILTER (on_time) AS on_time_quotes, count(*) FILTER (NOT on_time) AS late_quotes
FROM placed
GROUP BY currency, hour_start
