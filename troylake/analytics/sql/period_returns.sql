WITH periods AS (
    SELECT
        currency, latest_date, latest_price, unnest(['week', 'month', 'quarter', 'year', 'ytd']) AS period,
        unnest([
            latest_date - INTERVAL 7 DAY, latest_date - INTERVAL 1 MONTH, latest_date - INTERVAL 3 MONTH,
            latest_date - INTERVAL 12 MONTH, date_trunc('year', latest_date) - INTERVAL 1 DAY
        ]) AS beginning
    FROM (
        SELECT currency, max(event_date) AS latest_date, arg_max(avg_price, event_date) AS latest_price
        FROM daily
        GROUP BY currency
    )
),
starts AS (
    SELECT p.currency, latest_date, latest_price, period, arg_max(avg_price, event_date) AS start_price
    FROM periods AS p
    LEFT JOIN daily AS d ON d.currency IS NOT DISTINCT FROM p.currency AND d.event_date <= p.beginning
    GROUP BY ALL
),
changes AS (
    SELECT *, CASE
        WHEN abs(latest_price - start_price) <= 1e-9 * greatest(latest_price, start_price) THEN 0
        ELSE 100 * (latest_price - start_price) / start_price END AS change
    FROM starts
)
SELECT
    currency, latest_date, any_value(latest_price) AS latest_price,
    max(change) FILTER (period = 'week') AS week_pct_change,
    max(change) FILTER (period = 'month') AS month_pct_change,
    max(change) FILTER (period = 'quarter') AS quarter_pct_change,
    max(change) FILTER (period = 'year') AS year_pct_change,
    max(change) FILTER (period = 'ytd') AS ytd_pct_change
FROM changes
GROUP BY currency, latest_date
