-- Orders each known customer places in February 2024.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
feats AS (SELECT billing_email, CAST(date_diff('day', CAST(max(date_created) AS DATE), DATE '2024-02-01') AS INTEGER) AS recency,
  CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, coalesce(sum(total), 0)::DOUBLE AS monetary,
  avg(quantity)::DOUBLE AS quantity_avg, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_total
  FROM lines WHERE billing_email IS NOT NULL AND date_created <= TIMESTAMP '2024-01-31 00:00:00' GROUP BY billing_email),
labels AS (SELECT billing_email, count(DISTINCT order_id) AS n FROM lines
  WHERE billing_email IS NOT NULL AND date_created >= TIMESTAMP '2024-02-01 00:00:00' AND date_created < TIMESTAMP '2024-03-01 00:00:00' GROUP BY 1)
SELECT f.billing_email, CAST(coalesce(l.n, 0) AS BIGINT) AS label FROM feats f LEFT JOIN labels l USING (billing_email)
