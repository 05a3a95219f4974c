SELECT
    currency, CAST(year(tick_date) AS INTEGER) AS year, CAST(month(tick_date) AS INTEGER) AS month, count(*) AS ticks,
    quantile_cont(price, 0.25) AS q1_price, quantile_cont(price, 0.5) AS median_price,
    quantile_cont(price, 0.75) AS q3_price
FROM ticks
GROUP BY ALL
