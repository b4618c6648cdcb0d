-- Traditional CLV: mean monthly spend times retention over churn (upstream cohort matrix).
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
monthly AS (SELECT billing_email, strftime(date_created, '%Y-%m') AS ym, sum(total) AS revenue
            FROM lines WHERE billing_email IS NOT NULL AND date_created IS NOT NULL GROUP BY 1, 2),
spend AS (SELECT avg(CAST(revenue AS DOUBLE)) AS avg_monthly_revenue FROM monthly),
cells AS (
  SELECT cohort_month, CAST(CAST(regexp_extract(name, '(\d+)$', 1) AS INTEGER) AS INTEGER) AS month_offset, CAST(value AS BIGINT) AS customers
  FROM (UNPIVOT cohort_counts ON COLUMNS(* EXCLUDE (cohort_month)) INTO NAME name VALUE value)),
sized AS (SELECT c.cohort_month, c.month_offset, c.customers, s.customers AS cohort_size,
                 CASE WHEN s.customers = 0 OR c.customers IS NULL THEN NULL ELSE c.customers::DOUBLE / s.customers END AS retention
          FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.month_offset = 0),
per_offset AS (SELECT month_offset, avg(retention) AS r FROM sized WHERE month_offset >= 1 GROUP BY 1),
rate AS (SELECT avg(r) AS retention_rate FROM per_offset)
SELECT avg_monthly_revenue, retention_rate, 1 - retention_rate AS churn_rate,
       CASE WHEN 1 - retention_rate = 0 THEN NULL ELSE avg_monthly_revenue * retention_rate / (1 - retention_rate) END AS clv,
       100 * retention_rate AS retention_pct
FROM spend, rate
