-- Clean lines placed by 2024-01-31 00:00:00.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1)
SELECT line_id, order_id, billing_email, date_created, base_product, product_name, quantity, line_total, total, loaded_at FROM lines WHERE date_created <= TIMESTAMP '2024-01-31 00:00:00'
