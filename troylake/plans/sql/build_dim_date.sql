SELECT DISTINCT
    CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_id, event_date AS full_date,
    CAST(day(event_date) AS INTEGER) AS day, CAST(month(event_date) AS INTEGER) AS month,
    CAST(year(event_date) AS INTEGER) AS year
FROM loaded_prices
