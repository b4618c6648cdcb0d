-- Mean revenue per active customer-month.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
monthly AS (SELECT billing_email, strftime(date_created, '%Y-%m') AS ym, sum(total) AS revenue
            FROM lines WHERE billing_email IS NOT NULL AND date_created IS NOT NULL GROUP BY 1, 2)
SELECT avg(CAST(revenue AS DOUBLE)) AS avg_monthly_revenue, CAST(count(*) AS BIGINT) AS customer_months FROM monthly
