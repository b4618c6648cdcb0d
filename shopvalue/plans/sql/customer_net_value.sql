-- Paid, refunded and net money per address as typed.
WITH events AS (SELECT DISTINCT change_id, order_id, status, total, changed_at FROM order_status_changes),
feed AS (
  SELECT order_id, arg_max(status, (changed_at, change_id)) AS current,
         sum(total) FILTER (WHERE status = 'refunded') AS refunded
  FROM events GROUP BY order_id),
valued AS (
  SELECT h.billing_email, h.total, f.refunded,
         coalesce(f.current, h.status) IN ('completed', 'processing', 'refunded') AND h.total IS NOT NULL AS paid
  FROM order_headers h LEFT JOIN feed f USING (order_id) WHERE h.billing_email IS NOT NULL)
SELECT billing_email, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid_orders,
       coalesce(sum(total) FILTER (WHERE paid), 0)::DECIMAL(28, 2) AS gross_revenue,
       coalesce(sum(refunded) FILTER (WHERE paid), 0)::DECIMAL(28, 2) AS refunds,
       (coalesce(sum(total) FILTER (WHERE paid), 0) + coalesce(sum(refunded) FILTER (WHERE paid), 0))::DECIMAL(28, 2) AS net_revenue
FROM valued GROUP BY billing_email
