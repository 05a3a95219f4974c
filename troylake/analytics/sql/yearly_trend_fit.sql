SELECT
    currency, CAST(year(event_date) AS INTEGER) AS year, count(*) AS days, exp(regr_intercept(y, x)) AS start_price,
    exp(365 * regr_slope(y, x)) AS yearly_factor, CASE WHEN max(y) - min(y) > 1e-9 THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT *, ln(avg_price) AS y, dayofyear(event_date) - 1 AS x FROM daily)
GROUP BY currency, year(event_date)
HAVING count(*) >= 10
