-- Customers per pair of metrics and pair of rank bins.
WITH cells AS (
  SELECT billing_email, unnest([
    {'i': 1, 'f': 'ltv', 'v': ltv}, {'i': 2, 'f': 'total_order_count', 'v': total_order_count::DOUBLE},
    {'i': 3, 'f': 'avg_order_value', 'v': avg_order_value},
    {'i': 4, 'f': 'avg_time_between_orders', 'v': avg_time_between_orders},
    {'i': 5, 'f': 'non_subscription_orders', 'v': non_subscription_orders::DOUBLE},
    {'i': 6, 'f': 'subscription_orders', 'v': subscription_orders::DOUBLE}], recursive := true)
  FROM customer_metrics),
binned AS (
  SELECT billing_email, i, f, v,
         (10 * (rank() OVER (PARTITION BY i ORDER BY v) - 1) // count(*) OVER (PARTITION BY i))::INT AS bin
  FROM cells WHERE v IS NOT NULL AND NOT isnan(v)),
placed AS (SELECT *, min(v) OVER (PARTITION BY i, bin) AS start FROM binned)
SELECT x.f AS feature_x, y.f AS feature_y, x.bin AS bin_x, y.bin AS bin_y, x.start AS x_from, y.start AS y_from,
       count(*) AS customers
FROM placed x JOIN placed y ON x.billing_email = y.billing_email AND x.i < y.i GROUP BY ALL
