WITH means AS (
    SELECT
        currency, event_date, avg_price,
        CASE WHEN count(*) OVER fast = 50 THEN avg(avg_price) OVER fast END AS ma_50,
        CASE WHEN count(*) OVER slow = 200 THEN avg(avg_price) OVER slow END AS ma_200
    FROM daily
    WINDOW
        fast AS (PARTITION BY currency ORDER BY event_date ROWS 49 PRECEDING),
        slow AS (PARTITION BY currency ORDER BY event_date ROWS 199 PRECEDING)
)
SELECT * EXCLUDE (high), CASE high - lag(high) OVER (PARTITION BY currency ORDER BY event_date)
    WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS crossing
FROM (SELECT *, CAST(ma_50 > ma_200 * (1 + 1e-9) AS INTEGER) AS high FROM means)
