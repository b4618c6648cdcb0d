-- Upstream metrics, NaN read as NULL.
WITH upstream AS (SELECT billing_email, CASE WHEN CAST(ltv AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE ltv END AS ltv, total_order_count,
  CASE WHEN CAST(avg_order_value AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg_order_value END AS avg_order_value,
  CASE WHEN CAST(avg_time_between_orders AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg_time_between_orders END AS avg_time_between_orders,
  non_subscription_orders, subscription_orders FROM customer_metrics)
SELECT * FROM upstream
