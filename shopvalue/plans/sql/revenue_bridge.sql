WITH active AS (
  SELECT billing_email AS c, date_trunc('month', date_created)::DATE AS m, coalesce(sum(total), 0) AS spent
  FROM order_headers WHERE billing_email IS NOT NULL AND date_created IS NOT NULL GROUP BY ALL),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM active), (SELECT max(m) FROM active), INTERVAL 1 MONTH))::DATE AS m),
first AS (SELECT c, min(m) AS start FROM active GROUP BY c),
moves AS (
  SELECT coalesce(a.m, (p.m + INTERVAL 1 MONTH)::DATE) AS m, a.spent, p.spent AS before, coalesce(a.c, p.c) AS c
  FROM active a FULL JOIN active p ON a.c = p.c AND a.m = p.m + INTERVAL 1 MONTH)
SELECT strftime(m, '%Y-%m') AS year_month, coalesce(sum(spent), 0) AS revenue,
  count(*) FILTER (m = start) AS new_customers, coalesce(sum(spent) FILTER (m = start), 0) AS new_revenue,
  count(*) FILTER (spent IS NOT NULL AND before IS NOT NULL) AS retained_customers, coalesce(sum(spent - before), 0) AS retained_change,
  count(*) FILTER (m > start AND before IS NULL) AS returned_customers, coalesce(sum(spent) FILTER (m > start AND before IS NULL), 0) AS returned_revenue,
  count(*) FILTER (spent IS NULL AND before IS NOT NULL) AS lapsed_customers, coalesce(sum(before) FILTER (spent IS NULL), 0) AS lapsed_revenue
FROM months LEFT JOIN (moves JOIN first USING (c)) USING (m) GROUP BY m
