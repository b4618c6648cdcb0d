WITH sold AS (SELECT o.* FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey),
monthly AS (SELECT sum(coalesce(o_totalprice, 0)) AS revenue, count(DISTINCT o_orderkey) AS orders FROM sold
            WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY o_custkey, date_trunc('month', o_orderdate)),
spend AS (SELECT avg(revenue) AS r, avg(orders) AS f FROM monthly),
value AS (SELECT avg(o_totalprice) AS p FROM orders WHERE o_orderkey IN (SELECT l_orderkey FROM lineitem)),
life AS (SELECT avg(date_diff('month', first, last)) AS l FROM (
  SELECT min(o_orderdate) AS first, max(o_orderdate) AS last FROM orders GROUP BY o_custkey)),
active AS (SELECT DISTINCT o_custkey AS c, date_trunc('month', o_orderdate) AS m FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
cohort AS (SELECT c, min(m) AS start FROM active GROUP BY c),
sizes AS (SELECT start, count(*) AS n FROM cohort GROUP BY start),
grid AS (SELECT start, n, unnest(range(0, date_diff('month', start, (SELECT max(m) FROM active)) + 1)) AS k FROM sizes),
counts AS (SELECT start, date_diff('month', start, m) AS k, count(*) AS n FROM active JOIN cohort USING (c) GROUP BY ALL),
rate AS (SELECT avg(share) AS r FROM (
  SELECT avg(coalesce(counts.n, 0) / grid.n) AS share FROM grid LEFT JOIN counts USING (start, k) WHERE k > 0 GROUP BY k))
SELECT 'basic' AS model, r * l AS clv FROM spend, life
UNION ALL SELECT 'granular', p * f * l FROM value, spend, life
UNION ALL SELECT 'traditional', spend.r * rate.r / nullif(1 - rate.r, 0) FROM spend, rate
