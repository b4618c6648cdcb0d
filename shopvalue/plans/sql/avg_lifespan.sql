-- Mean customer lifespan in months.
WITH per_customer AS (
  SELECT billing_email, (year(max(date_created)) * 12 + month(max(date_created))) - (year(min(date_created)) * 12 + month(min(date_created))) AS lifespan
  FROM order_headers GROUP BY billing_email)
SELECT avg(lifespan)::DOUBLE AS lifespan_months, CAST(count(*) AS BIGINT) AS customers FROM per_customer
