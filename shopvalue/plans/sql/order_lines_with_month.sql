-- Clean order lines (latest load per line_id) tagged with their YYYY-MM month.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1)
SELECT line_id, order_id, billing_email, date_created, total, strftime(date_created, '%Y-%m') AS year_month
FROM lines
