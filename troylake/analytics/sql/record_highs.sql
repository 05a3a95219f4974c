WITH records AS (
    SELECT currency, event_date, high_price
    FROM daily
    WINDOW earlier AS (PARTITION BY currency ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY high_price > coalesce(max(high_price) OVER earlier, 0)
)
SELECT
    *, lag(high_price) OVER by_day AS previous_record,
    CAST(event_date - lag(event_date) OVER by_day AS INTEGER) AS days_since_record
FROM records
WINDOW by_day AS (PARTITION BY currency ORDER BY event_date)
