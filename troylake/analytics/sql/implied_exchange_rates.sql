WITH matched AS (
    SELECT *, epoch_us(event_ts) - epoch_us(usd_ts) <= 3600000000 AS fresh
    FROM ticks
    ASOF LEFT JOIN (
        SELECT event_ts AS usd_ts, max(price) AS usd_price FROM ticks WHERE currency = 'USD' GROUP BY ALL
    ) ON event_ts >= usd_ts
    WHERE currency <> 'USD'
)
SELECT
    currency, event_ts, price, if(fresh, usd_ts, NULL) AS usd_ts, if(fresh, usd_price, NULL) AS usd_price,
    if(fresh, price / usd_price, NULL) AS exchange_rate
FROM matched
