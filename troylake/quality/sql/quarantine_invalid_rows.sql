SELECT * EXCLUDE (event_date), CASE
    WHEN price IS NULL THEN 'no_price' WHEN price <= 0 THEN 'not_positive' WHEN event_date IS NULL THEN 'no_date'
    END AS reason
FROM (
    SELECT 'quotes' AS input_name, quote_id, currency, updated_at AS date_text, NULL AS price_text, price, event_date
    FROM dated_quotes
    UNION ALL
    SELECT 'history', NULL, NULL, date_text, price_text, gold_price, event_date FROM history_lines
)
WHERE reason IS NOT NULL
