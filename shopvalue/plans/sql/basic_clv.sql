-- Basic CLV: mean monthly spend (line grain) times mean lifespan in months.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
monthly AS (SELECT billing_email, strftime(date_created, '%Y-%m') AS ym, sum(total) AS revenue
            FROM lines WHERE billing_email IS NOT NULL AND date_created IS NOT NULL GROUP BY 1, 2),
spend AS (SELECT avg(CAST(revenue AS DOUBLE)) AS avg_monthly_revenue FROM monthly),
life AS (SELECT avg(lifespan)::DOUBLE AS lifespan_months FROM (
  SELECT (year(max(date_created)) * 12 + month(max(date_created))) - (year(min(date_created)) * 12 + month(min(date_created))) AS lifespan
  FROM order_headers GROUP BY billing_email))
SELECT avg_monthly_revenue, lifespan_months, avg_monthly_revenue * lifespan_months AS clv FROM spend, life
