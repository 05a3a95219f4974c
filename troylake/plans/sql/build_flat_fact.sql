SELECT
    CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_id, gold_price AS price,
    currency, source, ingestion_type, ingestion_timestamp
FROM loaded_prices
