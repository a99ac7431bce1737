SELECT 'order_status' AS column_name, order_status AS value FROM raw_orders
UNION SELECT 'payment_type', payment_type FROM raw_order_payments
UNION SELECT 'customer_state', customer_state FROM raw_customers
UNION SELECT 'seller_state', seller_state FROM raw_sellers
ORDER BY column_name, value NULLS LAST
