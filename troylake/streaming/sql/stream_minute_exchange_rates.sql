WITH closes AS (
    SELECT
        currency, time_bucket(INTERVAL 1 MINUTE, event_ts) AS minute_start,
        last(price ORDER BY event_ts, price) AS close_price
    FROM ticks
    GROUP BY currency, minute_start
)
SELECT
    f.currency, minute_start, f.close_price, d.close_price AS usd_close_price,
    f.close_price / d.close_price AS exchange_rate
FROM closes AS f
JOIN closes AS d USING (minute_start)
WHERE f.currency <> 'USD' AND d.currency = 'USD'
