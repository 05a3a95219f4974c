SELECT
    currency, CASE WHEN currency = 'USD' THEN '$' WHEN currency = 'EGP' THEN 'E£'
        WHEN currency IS NOT NULL THEN 'Symbol' END AS symbol,
    count(*) AS observations, avg(gold_price) AS avg_price, min(gold_price) AS low_price,
    max(gold_price) AS high_price, min(event_date) AS first_date, max(event_date) AS last_date
FROM usable
GROUP BY currency
