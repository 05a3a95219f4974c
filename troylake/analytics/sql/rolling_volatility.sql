SELECT currency, event_date, window_start, if(annualized < 1e-9, 0, annualized) AS volatility
FROM (
    SELECT
        currency, event_date, min(event_date) OVER recent AS window_start, count(previous_price) OVER recent AS size,
        stddev_samp(ln(avg_price / previous_price)) OVER recent * sqrt(252) AS annualized
    FROM daily
    WINDOW recent AS (PARTITION BY currency ORDER BY event_date ROWS 19 PRECEDING)
)
WHERE size = 20
