WITH known AS (SELECT * FROM order_headers WHERE billing_email IS NOT NULL AND date_created IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY billing_email ORDER BY date_created, order_id) AS n FROM known),
first AS (SELECT billing_email, order_id, date_created + INTERVAL 365 DAY AS until FROM ranked
          WHERE n = 1 AND date_created + INTERVAL 365 DAY <= (SELECT max(date_created) FROM order_headers)),
year AS (SELECT f.order_id, count(*) > 1 AS returned, coalesce(sum(k.total), 0) AS revenue
         FROM first f JOIN known k ON k.billing_email = f.billing_email AND k.date_created <= f.until GROUP BY f.order_id),
latest AS (SELECT line_id, arg_max(order_id, loaded_at) AS order_id, arg_max(struct_pack(p := base_product), loaded_at).p AS base_product
           FROM order_lines GROUP BY line_id)
SELECT base_product, count(*) AS customers, count(*) FILTER (returned) AS returning_customers,
       count(*) FILTER (returned) / count(*) AS return_rate, sum(revenue)::DOUBLE / count(*) AS revenue_per_customer
FROM (SELECT DISTINCT order_id, base_product FROM latest WHERE base_product IS NOT NULL) JOIN year USING (order_id) GROUP BY base_product
