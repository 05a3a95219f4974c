SELECT currency, year, month, avg(gold_price) AS avg_price, count(*) AS observations
FROM usable
GROUP BY ALL
