-- Per-customer metrics built from the order table.
WITH built AS (SELECT billing_email, coalesce(sum(total), 0)::DOUBLE AS ltv, CAST(count(*) AS BIGINT) AS total_order_count,
  avg(total)::DOUBLE AS avg_order_value,
  CASE WHEN count(*) > 1 THEN date_diff('day', CAST(min(date_created) AS DATE), CAST(max(date_created) AS DATE))::DOUBLE / (count(*) - 1) ELSE 0.0 END AS avg_time_between_orders,
  CAST(count(*) FILTER (WHERE is_subscription = false) AS BIGINT) AS non_subscription_orders,
  CAST(count(*) FILTER (WHERE is_subscription) AS BIGINT) AS subscription_orders
  FROM order_headers WHERE billing_email IS NOT NULL GROUP BY billing_email)
SELECT * FROM built
