WITH overall AS (
    SELECT
        currency, max(event_date) AS latest_date, max(gold_price) AS high_price, min(gold_price) AS low_price,
        avg(gold_price) AS avg_price, count(*) AS observations
    FROM usable
    GROUP BY currency
)
SELECT
    o.currency, o.latest_date, d.high_price AS current_price, d.price_change AS daily_change,
    100 * d.price_change / d.previous_price AS daily_pct_change, o.high_price, o.low_price, o.avg_price, o.observations
FROM overall AS o
JOIN daily_changes AS d ON d.currency IS NOT DISTINCT FROM o.currency AND d.event_date = o.latest_date
