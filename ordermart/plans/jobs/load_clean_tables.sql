WITH loaded (table_name, primary_key, column_count, rows_loaded) AS (
    SELECT 'orders_clean', 'order_id', 12, count(*) FROM raw_orders
    UNION ALL SELECT 'order_items_clean', NULL, 7, count(*) FROM raw_order_items
    UNION ALL SELECT 'order_payments_clean', NULL, 5, count(*) FROM raw_order_payments
    UNION ALL SELECT 'order_reviews_clean', NULL, 8, count(*) FROM raw_order_reviews
    UNION ALL SELECT 'customers_clean', 'customer_id', 5, count(*) FROM raw_customers
    UNION ALL SELECT 'sellers_clean', 'seller_id', 4, count(*) FROM raw_sellers
    UNION ALL SELECT 'products_clean', 'product_id', 11, count(*) FROM raw_products
    UNION ALL SELECT 'category_translation_clean', 'product_category_name', 2, count(*)
        FROM raw_category_translation
)
SELECT *, rows_loaded AS rows_after_retry FROM loaded
