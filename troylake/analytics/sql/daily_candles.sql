SELECT
    currency, tick_date, first(price ORDER BY event_ts, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY event_ts, price) AS close_price,
    first(event_ts ORDER BY price DESC, event_ts) AS high_at, first(event_ts ORDER BY price, event_ts) AS low_at,
    count(*) AS ticks
FROM ticks
GROUP BY currency, tick_date
