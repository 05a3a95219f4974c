WITH arrivals AS (
    SELECT *, (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS delay, max(event_ts) OVER earlier AS newest
    FROM (SELECT DISTINCT quote_id, currency, received_at, event_ts FROM dated_quotes WHERE event_ts IS NOT NULL)
    WINDOW earlier AS (
        PARTITION BY currency ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    currency, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, count(*) AS quote_count,
    count(*) FILTER (delay > 3600) AS late_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (newest > event_ts) AS out_of_order_count, max(delay) AS max_delay_seconds
FROM arrivals
GROUP BY ALL
