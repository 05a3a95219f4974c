SELECT
    currency, event_ts, price, min(price) OVER span AS low_24h, max(price) OVER span AS high_24h,
    count(*) OVER span AS ticks_24h
FROM ticks
WINDOW span AS (PARTITION BY currency ORDER BY epoch_us(event_ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
