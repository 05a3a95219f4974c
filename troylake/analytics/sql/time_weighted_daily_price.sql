WITH stretches AS (
    SELECT
        currency, price, epoch_us(event_ts) AS since,
        lead(epoch_us(event_ts)) OVER (PARTITION BY currency ORDER BY event_ts, price) AS until,
        list_distinct([tick_date, lead(tick_date) OVER (PARTITION BY currency ORDER BY event_ts, price)]) AS days
    FROM ticks
),
pieces AS (
    SELECT *, least(until, epoch_us(tick_date + 1)) - greatest(since, epoch_us(tick_date)) AS length
    FROM (SELECT *, unnest(days) AS tick_date FROM stretches)
)
SELECT currency, tick_date, sum(length) / 1e6 AS covered_seconds, sum(price * length) / sum(length) AS weighted_price
FROM pieces
GROUP BY currency, tick_date
