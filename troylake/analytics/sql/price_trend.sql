SELECT currency, event_date, avg_price, low_price, high_price, observations
FROM daily
WHERE event_date BETWEEN DATE '2022-07-01' AND DATE '2023-12-31'
