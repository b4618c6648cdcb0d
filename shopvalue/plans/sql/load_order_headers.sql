-- The order table unchanged.
SELECT order_id, billing_email, date_created, status, total, is_subscription, payment_method, customer_note FROM order_headers
