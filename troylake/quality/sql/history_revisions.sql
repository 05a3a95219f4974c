SELECT
    currency, event_date, count(DISTINCT gold_price) AS versions, count(DISTINCT delivery_id) AS deliveries,
    first(gold_price ORDER BY delivered_at, delivery_id, line_no) AS first_price,
    last(gold_price ORDER BY delivered_at, delivery_id, line_no) AS latest_price,
    min(gold_price) AS low_price, max(gold_price) AS high_price
FROM delivered_prices
WHERE isfinite(gold_price)
GROUP BY currency, event_date
HAVING versions > 1
