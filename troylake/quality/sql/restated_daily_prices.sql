SELECT
    currency, event_date,
    count(*) FILTER (known) AS observations_then, avg(gold_price) FILTER (known) AS avg_price_then,
    count(*) AS observations_now, avg(gold_price) AS avg_price_now
FROM (SELECT *, ingestion_timestamp < TIMESTAMPTZ '2023-10-01 00:00:00Z' AS known FROM usable)
WHERE event_date < DATE '2023-10-01'
GROUP BY currency, event_date
HAVING NOT bool_and(known)
