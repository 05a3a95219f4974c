WITH live AS (
    SELECT event_date, count(*) AS live_count, avg(gold_price) AS live_price
    FROM live_observations
    WHERE currency = 'USD' AND isfinite(gold_price)
    GROUP BY event_date
),
history AS (
    SELECT event_date, count(DISTINCT gold_price) AS history_count, avg(DISTINCT gold_price) AS history_price
    FROM history_observations
    WHERE isfinite(gold_price)
    GROUP BY event_date
)
SELECT
    event_date, coalesce(live_count, 0) AS live_count, live_price, coalesce(history_count, 0) AS history_count,
    history_price, live_price / history_price AS price_ratio,
    CASE
        WHEN history_price IS NULL THEN 'live_only'
        WHEN live_price IS NULL THEN 'history_only'
        WHEN price_ratio BETWEEN 0.99 AND 1.01 THEN 'agree'
        ELSE 'disagree' END AS status
FROM live
FULL JOIN history USING (event_date)
