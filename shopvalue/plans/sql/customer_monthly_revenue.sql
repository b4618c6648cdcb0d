-- Revenue per customer and month, the order total summed once per line.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1)
SELECT billing_email, strftime(date_created, '%Y-%m') AS year_month, CAST(sum(total) AS DECIMAL(28,2)) AS revenue
FROM lines WHERE billing_email IS NOT NULL AND date_created IS NOT NULL
GROUP BY 1, 2
