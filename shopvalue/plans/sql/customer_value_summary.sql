-- Per-customer first and last order, orders, active months, revenue, spend per month and lifespan.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1)
SELECT billing_email, min(date_created) AS first_order_at, max(date_created) AS last_order_at,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT strftime(date_created, '%Y-%m')) AS BIGINT) AS active_months,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
       sum(total)::DOUBLE / count(DISTINCT strftime(date_created, '%Y-%m')) AS avg_monthly_revenue,
       CAST((year(max(date_created)) * 12 + month(max(date_created))) - (year(min(date_created)) * 12 + month(min(date_created))) AS INTEGER) AS lifespan_months
FROM lines WHERE billing_email IS NOT NULL AND date_created IS NOT NULL GROUP BY billing_email
