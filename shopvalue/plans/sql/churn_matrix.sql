-- Churn per cohort and month offset.
WITH cells AS (
  SELECT cohort_month, CAST(regexp_extract(name, '(\d+)$', 1) AS INTEGER) AS month_offset, CAST(value AS BIGINT) AS customers
  FROM cohort_counts UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (cohort_month))))),
sized AS (SELECT c.cohort_month, c.month_offset, c.customers, s.customers AS cohort_size,
                 CASE WHEN s.customers = 0 OR c.customers IS NULL THEN NULL ELSE c.customers::DOUBLE / s.customers END AS retention
          FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.month_offset = 0)
SELECT cohort_month, CAST(month_offset AS INTEGER) AS month_offset, 1 - retention AS churn FROM sized
