-- Distinct orders per customer and month, 0 for months without one.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
k AS (SELECT * FROM lines WHERE billing_email IS NOT NULL AND date_created IS NOT NULL),
per AS (SELECT billing_email, strftime(date_created, '%Y-%m') AS ym, count(DISTINCT order_id) AS n FROM k GROUP BY 1, 2),
months AS (SELECT DISTINCT strftime(date_created, '%Y-%m') AS ym FROM k),
custs AS (SELECT DISTINCT billing_email FROM k)
SELECT c.billing_email, m.ym AS year_month, CAST(coalesce(p.n, 0) AS BIGINT) AS orders
FROM custs c CROSS JOIN months m LEFT JOIN per p ON p.billing_email = c.billing_email AND p.ym = m.ym
