-- Units, lines and buyers per product and month.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1)
SELECT base_product, strftime(date_created, '%Y-%m') AS year_month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT billing_email) AS BIGINT) AS customers
FROM lines WHERE date_created IS NOT NULL GROUP BY 1, 2
