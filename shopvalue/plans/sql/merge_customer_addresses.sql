-- Orders and revenue per customer, spellings of an address joined.
WITH named AS (
  SELECT *, translate(trim(billing_email, ' ' || chr(9) || chr(10) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS customer_email
  FROM order_headers)
SELECT customer_email, count(DISTINCT billing_email) AS addresses, count(*) AS orders,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue,
       min(date_created) AS first_order_at, max(date_created) AS last_order_at,
       datediff('month', min(date_created), max(date_created))::INT AS lifespan_months
FROM named WHERE customer_email <> '' GROUP BY customer_email
