-- Every line of the customers seen by 2024-01-31 00:00:00 (NULL matches NULL).
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
known AS (SELECT DISTINCT billing_email FROM lines WHERE date_created <= TIMESTAMP '2024-01-31 00:00:00')
SELECT line_id, order_id, billing_email, date_created, base_product, product_name, quantity, line_total, total, loaded_at FROM lines l WHERE EXISTS (SELECT 1 FROM known k WHERE k.billing_email IS NOT DISTINCT FROM l.billing_email)
