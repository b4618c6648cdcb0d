-- Orders without lines, lines without orders and disagreeing totals.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
per AS (SELECT order_id, count(*) AS line_count, sum(line_total) AS line_sum, max(total) AS line_order_total FROM lines GROUP BY 1)
SELECT coalesce(p.order_id, h.order_id) AS order_id, h.order_id IS NOT NULL AS in_headers, CAST(coalesce(p.line_count, 0) AS BIGINT) AS line_count,
       CAST(p.line_sum AS DECIMAL(28,2)) AS line_sum, h.total AS header_total, p.line_order_total,
       h.total = p.line_order_total AS total_matches
FROM per p FULL OUTER JOIN order_headers h ON p.order_id = h.order_id
