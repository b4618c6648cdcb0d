-- Net revenue per acquisition month and months since then.
WITH events AS (SELECT DISTINCT change_id, order_id, status, total, changed_at FROM order_status_changes),
feed AS (
  SELECT order_id, arg_max(status, (changed_at, change_id)) AS current,
         sum(total) FILTER (WHERE status = 'refunded') AS refunded
  FROM events GROUP BY order_id),
valued AS (
  SELECT h.billing_email, date_trunc('month', h.date_created) AS month,
         CASE WHEN coalesce(f.current, h.status) IN ('completed', 'processing', 'refunded') AND h.total IS NOT NULL
              THEN h.total + coalesce(f.refunded, 0) ELSE 0 END AS net,
         min(date_trunc('month', h.date_created)) OVER (PARTITION BY h.billing_email) AS cohort
  FROM order_headers h LEFT JOIN feed f USING (order_id) WHERE h.billing_email IS NOT NULL),
cohorts AS (SELECT cohort, count(DISTINCT billing_email) AS cohort_size FROM valued GROUP BY cohort),
grid AS (
  SELECT cohort, cohort_size, unnest(range(0, 1 + datediff('month', cohort, (SELECT max(date_created) FROM order_headers)))) AS k
  FROM cohorts),
cells AS (SELECT cohort, datediff('month', cohort, month) AS k, sum(net) AS net FROM valued GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, k::INT AS month_offset, cohort_size,
       coalesce(net, 0)::DECIMAL(28, 2) AS net_revenue,
       sum(coalesce(net, 0)) OVER (PARTITION BY cohort ORDER BY k)::DOUBLE / cohort_size AS cumulative_value
FROM grid LEFT JOIN cells USING (cohort, k)
