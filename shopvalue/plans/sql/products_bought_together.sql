-- Pairs of products in the same order, compared with chance.
WITH latest AS (
  SELECT line_id, arg_max(order_id, loaded_at) AS order_id, arg_max(struct_pack(p := base_product), loaded_at).p AS product
  FROM order_lines GROUP BY line_id),
sold AS (SELECT DISTINCT order_id, product FROM latest WHERE product IS NOT NULL),
per_product AS (SELECT product, count(*) AS n FROM sold GROUP BY product),
pairs AS (
  SELECT a.product AS product_x, b.product AS product_y, count(*) AS orders_both
  FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product < b.product GROUP BY ALL)
SELECT product_x, product_y, orders_both, x.n AS orders_x, y.n AS orders_y,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM sold) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN per_product x ON x.product = product_x JOIN per_product y ON y.product = product_y
