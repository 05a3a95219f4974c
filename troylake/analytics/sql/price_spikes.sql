SELECT currency, event_ts, price, median(price) OVER nearby AS median_price, price / median_price AS price_ratio
FROM ticks
WINDOW nearby AS (PARTITION BY currency ORDER BY event_ts, price ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY price_ratio NOT BETWEEN 0.95 AND 1.05
