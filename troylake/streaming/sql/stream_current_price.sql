SELECT
    currency, max(t.event_ts) AS event_ts, last(t.price ORDER BY t.event_ts, t.price) AS price,
    max(t.price) AS high_price, min(t.price) AS low_price
FROM ticks AS t
GROUP BY currency
