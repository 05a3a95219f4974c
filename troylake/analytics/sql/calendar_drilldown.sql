SELECT
    currency, grain, if(depth >= 1, year, NULL) AS year, if(depth >= 2, quarter, NULL) AS quarter,
    if(depth >= 3, month, NULL) AS month,
    avg(gold_price) AS avg_price, min(gold_price) AS low_price, max(gold_price) AS high_price, count(*) AS observations
FROM (SELECT *, unnest(['all', 'year', 'quarter', 'month']) AS grain, unnest([0, 1, 2, 3]) AS depth FROM usable)
GROUP BY ALL
