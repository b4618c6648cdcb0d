-- Rates for 2018 to 2023 and overall.
WITH cells AS (
  SELECT cohort_month, CAST(regexp_extract(name, '(\d+)$', 1) AS INTEGER) AS month_offset, CAST(value AS BIGINT) AS customers
  FROM cohort_counts UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (cohort_month))))),
sized AS (SELECT c.cohort_month, c.month_offset, c.customers, s.customers AS cohort_size,
                 CASE WHEN s.customers = 0 OR c.customers IS NULL THEN NULL ELSE c.customers::DOUBLE / s.customers END AS retention
          FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.month_offset = 0),
y AS (SELECT substr(cohort_month, 1, 4) AS year, * FROM sized),
per_offset AS (SELECT year, month_offset, avg(retention) AS r FROM y WHERE month_offset >= 1 GROUP BY year, month_offset),
rate AS (SELECT year, avg(r) AS retention_rate FROM per_offset GROUP BY year),
po AS (SELECT month_offset, avg(retention) AS r FROM sized WHERE month_offset >= 1 GROUP BY 1),
overall AS (SELECT 'overall' AS period, avg(r) AS retention_rate FROM po),
periods AS (SELECT unnest(['2018', '2019', '2020', '2021', '2022', '2023']) AS period)
SELECT p.period, r.retention_rate, 1 - r.retention_rate AS churn_rate FROM periods p LEFT JOIN rate r ON r.year = p.period
UNION ALL SELECT period, retention_rate, 1 - retention_rate FROM overall
