-- Calendar months from first to last order per customer (NULL is one group).
SELECT billing_email, CAST(min(date_created) AS DATE) AS first_order_date, CAST(max(date_created) AS DATE) AS last_order_date,
       CAST((year(max(date_created)) * 12 + month(max(date_created))) - (year(min(date_created)) * 12 + month(min(date_created))) AS INTEGER) AS lifespan_months
FROM order_headers GROUP BY billing_email
