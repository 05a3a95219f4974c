SELECT currency, window_start, window_start + INTERVAL 1 HOUR AS window_end, avg(price) AS avg_price, count(*) AS ticks
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM ticks
)
GROUP BY currency, window_start
