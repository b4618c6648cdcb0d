-- Mean upstream metric per subscription segment, rounded half to even.
WITH upstream AS (SELECT billing_email, CASE WHEN CAST(ltv AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE ltv END AS ltv, total_order_count,
  CASE WHEN CAST(avg_order_value AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg_order_value END AS avg_order_value,
  CASE WHEN CAST(avg_time_between_orders AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE avg_time_between_orders END AS avg_time_between_orders,
  non_subscription_orders, subscription_orders FROM customer_metrics),
m AS (SELECT *, CASE WHEN subscription_orders > 0 THEN 1 ELSE 0 END AS segment FROM upstream WHERE ltv IS NOT NULL AND ltv <> 0),
long AS (SELECT segment, feature, CAST(value AS DOUBLE) AS value FROM (SELECT segment, ltv, CAST(total_order_count AS DOUBLE) AS total_order_count, avg_order_value, avg_time_between_orders, CAST(non_subscription_orders AS DOUBLE) AS non_subscription_orders, CAST(subscription_orders AS DOUBLE) AS subscription_orders FROM m) UNPIVOT INCLUDE NULLS (value FOR feature IN (ltv, total_order_count, avg_order_value, avg_time_between_orders, non_subscription_orders, subscription_orders)))
SELECT CAST(segment AS INTEGER) AS segment, feature, CAST(round_even(avg(value), 0) AS DOUBLE) AS mean_value, CAST(count(*) AS BIGINT) AS customers FROM long GROUP BY 1, 2
