WITH latest AS (
  SELECT line_id, arg_max(struct_pack(c := billing_email, p := base_product), loaded_at) AS l FROM order_lines GROUP BY line_id),
bought AS (SELECT DISTINCT l.c AS c, l.p AS p FROM latest WHERE l.c IS NOT NULL AND l.p IN (SELECT base_product FROM product_catalog)),
buyers AS (SELECT p, count(*)::DOUBLE AS n FROM bought GROUP BY p),
likeness AS (SELECT a.p AS x, b.p AS y, count(*) / sqrt(any_value(nx.n) * any_value(ny.n)) AS s
            FROM bought a JOIN bought b ON a.c = b.c AND a.p <> b.p JOIN buyers nx ON nx.p = a.p JOIN buyers ny ON ny.p = b.p GROUP BY ALL),
scores AS (SELECT c, y, round(sum(s), 6) AS score FROM bought JOIN likeness ON p = x
           WHERE y IN (SELECT base_product FROM product_catalog WHERE discontinued IS NOT TRUE) GROUP BY c, y),
ranked AS (SELECT c, y, score, row_number() OVER (PARTITION BY c ORDER BY score DESC, y) AS r
           FROM scores WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.c = scores.c AND b.p = y))
SELECT c AS billing_email, r AS offer_rank, y AS base_product, score FROM ranked WHERE r <= 3
