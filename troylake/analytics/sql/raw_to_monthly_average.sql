WITH observed AS (
    SELECT DISTINCT true AS live, event_date, price, currency FROM decoded_files WHERE status = 'ok'
    UNION ALL
    SELECT DISTINCT false, event_date, gold_price, currency FROM delivered_prices WHERE currency = 'USD'
)
SELECT
    currency, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
    avg(price) AS avg_price,
    count(*) FILTER (live) AS stream_observations, count(*) FILTER (NOT live) AS batch_observations
FROM observed
WHERE event_date IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY ALL
