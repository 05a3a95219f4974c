WITH falls AS (
    SELECT *, trough_price / peak_price AS remaining_share
    FROM (
        SELECT
            currency, event_date AS trough_date, low_price AS trough_price, max(high_price) OVER earlier AS peak_price
        FROM daily
        WINDOW earlier AS (PARTITION BY currency ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    WHERE trough_price / peak_price < 1
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY remaining_share, trough_date) = 1
)
SELECT
    f.currency, min(event_date) FILTER (high_price = peak_price) AS peak_date, peak_price, trough_date, trough_price,
    remaining_share, min(event_date) FILTER (event_date > trough_date AND high_price >= peak_price) AS recovery_date
FROM falls AS f
JOIN daily AS d ON d.currency IS NOT DISTINCT FROM f.currency
GROUP BY ALL
