SELECT
    event_date, price AS gold_price, currency, 'gold_api' AS source, 'stream' AS ingestion_type,
    TIMESTAMPTZ '2024-04-02 00:05:07Z' AS ingestion_timestamp, max(event_ts) AS event_ts
FROM dated_quotes
WHERE event_date IS NOT NULL AND price > 0
GROUP BY event_date, price, currency
