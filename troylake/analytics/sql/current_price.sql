SELECT currency, event_date, event_ts, price
FROM (
    SELECT currency, event_date, event_ts, price FROM dated_quotes
    UNION ALL
    SELECT currency, event_date, NULL, gold_price FROM history_lines
)
WHERE event_date IS NOT NULL AND isfinite(price) AND price > 0
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY event_date DESC, event_ts DESC NULLS LAST, price DESC) = 1
