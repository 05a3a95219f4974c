WITH spaced AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY currency ORDER BY event_ts) AS gap
    FROM ticks
)
SELECT
    currency, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS ticks,
    min(price) AS low_price, max(price) AS high_price
FROM (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY currency ORDER BY event_ts) AS silences FROM spaced
)
GROUP BY currency, silences
