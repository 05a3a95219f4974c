WITH quarters AS (
    SELECT
        currency, year, quarter, avg(gold_price) AS avg_price, min(gold_price) AS low_price,
        max(gold_price) AS high_price, count(*) AS observations,
        lag(avg(gold_price)) OVER (PARTITION BY currency ORDER BY year, quarter) AS previous
    FROM usable
    GROUP BY currency, year, quarter
)
SELECT * EXCLUDE (previous), CASE
    WHEN abs(avg_price - previous) <= 1e-9 * greatest(avg_price, previous) THEN 0
    ELSE 100 * (avg_price - previous) / previous END AS pct_change
FROM quarters
