SELECT currency, event_date, avg_price, previous_date, price_change, 100 * price_change / previous_price AS pct_change
FROM daily_changes
