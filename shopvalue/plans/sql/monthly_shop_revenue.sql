-- Orders, distinct buyers, revenue and subscription orders per month.
SELECT strftime(date_created, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT billing_email) AS BIGINT) AS customers, CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
       CAST(count(*) FILTER (WHERE is_subscription) AS BIGINT) AS subscription_orders
FROM order_headers WHERE date_created IS NOT NULL GROUP BY 1
