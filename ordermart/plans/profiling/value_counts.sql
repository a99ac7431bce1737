WITH codes (table_name, column_name, value) AS (
    SELECT 'raw_orders', 'order_status', order_status FROM raw_orders
    UNION ALL SELECT 'raw_order_payments', 'payment_type', payment_type FROM raw_order_payments
    UNION ALL SELECT 'raw_customers', 'customer_state', customer_state FROM raw_customers
    UNION ALL SELECT 'raw_sellers', 'seller_state', seller_state FROM raw_sellers
)
SELECT *, count(*) AS row_count
FROM codes
GROUP BY ALL
ORDER BY table_name, row_count DESC, value NULLS FIRST
