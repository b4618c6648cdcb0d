-- Traditional CLV with retention from cohorts built out of the order table.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
monthly AS (SELECT billing_email, strftime(date_created, '%Y-%m') AS ym, sum(total) AS revenue
            FROM lines WHERE billing_email IS NOT NULL AND date_created IS NOT NULL GROUP BY 1, 2),
spend AS (SELECT avg(CAST(revenue AS DOUBLE)) AS avg_monthly_revenue FROM monthly),
o AS (SELECT billing_email AS e, year(date_created) * 12 + month(date_created) AS m FROM order_headers
      WHERE billing_email IS NOT NULL AND date_created IS NOT NULL),
first_month AS (SELECT e, min(m) AS cm FROM o GROUP BY e),
active AS (SELECT DISTINCT o.e, f.cm, o.m - f.cm AS k FROM o JOIN first_month f USING (e)),
cnt AS (SELECT cm, k, count(*) AS n FROM active GROUP BY 1, 2),
grid AS (SELECT cm, unnest(range(0, lm - cm + 1)) AS k FROM (SELECT DISTINCT cm FROM first_month), (SELECT max(m) AS lm FROM o)),
ocells AS (SELECT g.cm, g.k, coalesce(cnt.n, 0) AS n FROM grid g LEFT JOIN cnt USING (cm, k)),
olabel AS (SELECT printf('%04d-%02d', (cm - 1) // 12, (cm - 1) % 12 + 1) AS cohort_month, k AS month_offset, n AS customers, cm FROM ocells),
sizedo AS (SELECT a.k AS month_offset, CASE WHEN s.n = 0 THEN NULL ELSE a.n::DOUBLE / s.n END AS retention FROM ocells a JOIN ocells s ON s.cm = a.cm AND s.k = 0),
per_offset AS (SELECT month_offset, avg(retention) AS r FROM sizedo WHERE month_offset >= 1 GROUP BY month_offset),
rate AS (SELECT avg(r) AS retention_rate FROM per_offset)
SELECT avg_monthly_revenue, retention_rate, 1 - retention_rate AS churn_rate,
       CASE WHEN 1 - retention_rate = 0 THEN NULL ELSE avg_monthly_revenue * retention_rate / (1 - retention_rate) END AS clv
FROM spend, rate
