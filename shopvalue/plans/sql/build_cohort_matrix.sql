-- Distinct customers of each first-order month active k months later, 0-filled up to the last month.
WITH o AS (SELECT billing_email AS e, year(date_created) * 12 + month(date_created) AS m FROM order_headers
      WHERE billing_email IS NOT NULL AND date_created IS NOT NULL),
first_month AS (SELECT e, min(m) AS cm FROM o GROUP BY e),
active AS (SELECT DISTINCT o.e, f.cm, o.m - f.cm AS k FROM o JOIN first_month f USING (e)),
cnt AS (SELECT cm, k, count(*) AS n FROM active GROUP BY 1, 2),
grid AS (SELECT cm, unnest(range(0, lm - cm + 1)) AS k FROM (SELECT DISTINCT cm FROM first_month), (SELECT max(m) AS lm FROM o)),
ocells AS (SELECT g.cm, g.k, coalesce(cnt.n, 0) AS n FROM grid g LEFT JOIN cnt USING (cm, k)),
olabel AS (SELECT printf('%04d-%02d', (cm - 1) // 12, (cm - 1) % 12 + 1) AS cohort_month, k AS month_offset, n AS customers, cm FROM ocells)
SELECT cohort_month, CAST(month_offset AS INTEGER) AS month_offset, CAST(customers AS BIGINT) AS customers FROM olabel
