WITH months AS (
    SELECT currency, year, month, avg(gold_price) AS avg_price, sum(gold_price) AS total, count(*) AS size
    FROM usable
    GROUP BY ALL
)
SELECT
    m.currency, m.year, m.month, m.avg_price, p.avg_price AS prior_year_price, m.avg_price / p.avg_price AS yoy_ratio,
    sum(m.total) OVER to_date / sum(m.size) OVER to_date AS ytd_avg_price
FROM months AS m
LEFT JOIN months AS p ON p.currency IS NOT DISTINCT FROM m.currency AND p.year = m.year - 1 AND p.month = m.month
WINDOW to_date AS (PARTITION BY m.currency, m.year ORDER BY m.month)
