SELECT 'raw_orders' AS table_name, count(*) AS row_count, 8 AS column_count FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*), 7 FROM raw_order_items
UNION ALL SELECT 'raw_order_payments', count(*), 5 FROM raw_order_payments
UNION ALL SELECT 'raw_order_reviews', count(*), 7 FROM raw_order_reviews
UNION ALL SELECT 'raw_customers', count(*), 5 FROM raw_customers
UNION ALL SELECT 'raw_sellers', count(*), 4 FROM raw_sellers
UNION ALL SELECT 'raw_products', count(*), 9 FROM raw_products
UNION ALL SELECT 'raw_category_translation', count(*), 2 FROM raw_category_translation
UNION ALL SELECT 'raw_geolocation', count(*), 5 FROM raw_geolocation
