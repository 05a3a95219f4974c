WITH weekly AS (
    SELECT currency, date_trunc('week', event_date) AS monday, avg(gold_price) AS price FROM usable GROUP BY ALL
),
moves AS (
    SELECT w.currency, w.monday, ln(w.price / p.price) AS move
    FROM weekly AS w
    JOIN weekly AS p ON p.currency = w.currency AND p.monday = w.monday - INTERVAL 7 DAY
)
SELECT
    a.currency AS currency_a, b.currency AS currency_b, count(*) AS weeks,
    CASE WHEN least(max(a.move) - min(a.move), max(b.move) - min(b.move)) > 1e-9 THEN corr(a.move, b.move) END
        AS correlation
FROM moves AS a
JOIN moves AS b ON a.monday = b.monday AND a.currency < b.currency
GROUP BY a.currency, b.currency
HAVING count(*) >= 3
