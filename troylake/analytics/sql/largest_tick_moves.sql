WITH moves AS (
    SELECT *, lag(event_ts) OVER in_order AS previous_ts, lag(price) OVER in_order AS previous_price
    FROM ticks
    WINDOW in_order AS (PARTITION BY currency ORDER BY event_ts, price)
    QUALIFY price <> previous_price
)
SELECT
    currency,
    CAST(row_number() OVER (PARTITION BY currency ORDER BY move_factor DESC, event_ts, price) AS INTEGER) AS move_rank,
    event_ts, price, previous_ts, previous_price, move_factor
FROM (SELECT *, greatest(price, previous_price) / least(price, previous_price) AS move_factor FROM moves)
QUALIFY move_rank <= 10
