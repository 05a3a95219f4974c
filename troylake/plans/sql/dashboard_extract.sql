SELECT
    event_date AS full_date, CAST(day(event_date) AS INTEGER) AS day, CAST(month(event_date) AS INTEGER) AS month,
    CAST(year(event_date) AS INTEGER) AS year,
    strftime(ingestion_timestamp AT TIME ZONE 'UTC', '%H:%M:%S') AS full_time, currency AS currency_name,
    CASE WHEN currency = 'USD' THEN '$' WHEN currency = 'EGP' THEN 'E£'
        WHEN currency IS NOT NULL THEN 'Symbol' END AS symbol,
    gold_price AS price, 1.0 AS "exchangeRate"
FROM loaded_prices
