SELECT
    year, month,
    avg(gold_price) FILTER (currency = 'USD') AS usd,
    avg(gold_price) FILTER (currency = 'EUR') AS eur,
    avg(gold_price) FILTER (currency = 'GBP') AS gbp,
    avg(gold_price) FILTER (currency = 'JPY') AS jpy,
    avg(gold_price) FILTER (currency = 'EGP') AS egp
FROM usable
WHERE currency IN ('USD', 'EUR', 'GBP', 'JPY', 'EGP')
GROUP BY year, month
