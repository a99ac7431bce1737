SELECT 'dim_customers' AS object_name, 'view' AS object_type, count(*) AS row_count, 5 AS column_count
    FROM raw_customers
UNION ALL SELECT 'dim_sellers', 'view', count(*), 4 FROM raw_sellers
UNION ALL SELECT 'dim_products', 'view', count(*), 9 FROM raw_products
UNION ALL SELECT 'dim_date', 'table', count(*), 8 FROM calendar_days
UNION ALL SELECT 'fact_order_items', 'view', count(*), 10 FROM wide_lines
UNION ALL SELECT 'fact_orders', 'view', count(*), 17 FROM raw_orders
