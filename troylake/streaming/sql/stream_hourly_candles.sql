SELECT
    currency, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start,
    first(price ORDER BY event_ts, price) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY event_ts, price) AS close_price, count(*) AS ticks
FROM ticks
GROUP BY currency, hour_start
