SELECT
    t.currency, event_ts, price, event_date AS reference_date, avg_price AS reference_price,
    price / avg_price AS price_ratio
FROM ticks AS t
ASOF JOIN daily AS d ON d.currency = t.currency AND tick_date > event_date
WHERE tick_date - event_date <= 7 AND price_ratio NOT BETWEEN 0.95 AND 1.05
