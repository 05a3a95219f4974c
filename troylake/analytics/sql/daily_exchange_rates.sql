SELECT f.currency, event_date, f.avg_price, d.avg_price AS usd_price, f.avg_price / d.avg_price AS exchange_rate
FROM daily AS f
JOIN daily AS d USING (event_date)
WHERE f.currency <> 'USD' AND d.currency = 'USD'
