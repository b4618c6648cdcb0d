-- Granular CLV: order value times monthly order frequency times lifespan.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
per_order AS (SELECT order_id, avg(CAST(total AS DOUBLE)) AS v FROM lines GROUP BY order_id),
value AS (SELECT avg(v) AS revenue_per_purchase FROM per_order),
monthly AS (SELECT billing_email, strftime(date_created, '%Y-%m') AS ym, count(DISTINCT order_id) AS n
            FROM lines WHERE billing_email IS NOT NULL AND date_created IS NOT NULL GROUP BY 1, 2),
freq AS (SELECT avg(n)::DOUBLE AS purchase_frequency FROM monthly),
life AS (SELECT avg(lifespan)::DOUBLE AS lifespan_months FROM (
  SELECT (year(max(date_created)) * 12 + month(max(date_created))) - (year(min(date_created)) * 12 + month(min(date_created))) AS lifespan
  FROM order_headers GROUP BY billing_email))
SELECT revenue_per_purchase, purchase_frequency, lifespan_months,
       revenue_per_purchase * purchase_frequency * lifespan_months AS clv
FROM value, freq, life
