-- Mean over orders of each order's mean line total.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
per_order AS (SELECT order_id, avg(CAST(total AS DOUBLE)) AS v FROM lines GROUP BY order_id)
SELECT avg(v) AS revenue_per_purchase, CAST(count(*) AS BIGINT) AS orders FROM per_order
