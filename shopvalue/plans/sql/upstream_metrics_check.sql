-- Upstream metrics beside counts and ltv rebuilt from orders.
WITH upstream AS (SELECT billing_email, CASE WHEN CAST(ltv AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE ltv END AS ltv, total_order_count,
  CASE WHEN CAST(avg_order_value AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg_order_value END AS avg_order_value,
  CASE WHEN CAST(avg_time_between_orders AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg_time_between_orders END AS avg_time_between_orders,
  non_subscription_orders, subscription_orders FROM customer_metrics),
rebuilt AS (SELECT billing_email, count(*) AS orders, coalesce(sum(total), 0)::DOUBLE AS ltv FROM order_headers WHERE billing_email IS NOT NULL GROUP BY 1)
SELECT coalesce(u.billing_email, r.billing_email) AS billing_email, u.billing_email IS NOT NULL AS in_upstream, u.total_order_count AS upstream_orders,
       CAST(coalesce(r.orders, 0) AS BIGINT) AS orders, u.ltv AS upstream_ltv, coalesce(r.ltv, 0.0) AS ltv,
       CASE WHEN u.billing_email IS NULL THEN NULL ELSE u.total_order_count = coalesce(r.orders, 0) END AS orders_match
FROM upstream u FULL OUTER JOIN rebuilt r ON u.billing_email = r.billing_email
