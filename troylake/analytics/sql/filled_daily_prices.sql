WITH calendar AS (
    SELECT
        currency, CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS price_date
    FROM daily
    GROUP BY currency
)
SELECT
    c.currency, price_date, b.avg_price AS carried_price,
    b.avg_price + (a.avg_price - b.avg_price) * (price_date - b.event_date) / greatest(a.event_date - b.event_date, 1)
        AS interpolated_price,
    CAST(price_date - b.event_date AS INTEGER) AS days_stale
FROM calendar AS c
ASOF JOIN daily AS b ON b.currency IS NOT DISTINCT FROM c.currency AND price_date >= b.event_date
ASOF JOIN daily AS a ON a.currency IS NOT DISTINCT FROM c.currency AND price_date <= a.event_date
