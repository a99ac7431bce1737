WITH counts AS (
    SELECT 'orders_clean' AS table_name, count(*) - count(COLUMNS(*))
    FROM (SELECT * EXCLUDE (update_id, exported_at) FROM order_versions WHERE update_id IS NULL)
    UNION ALL BY NAME
    SELECT 'order_items_clean' AS table_name, count(*) - count(COLUMNS(*))
    FROM typed_items
    UNION ALL BY NAME
    SELECT 'order_payments_clean' AS table_name, count(*) - count(COLUMNS(*))
    FROM typed_payments
    UNION ALL BY NAME
    SELECT 'order_reviews_clean' AS table_name, count(*) - count(COLUMNS(*))
    FROM typed_reviews
    UNION ALL BY NAME
    SELECT 'customers_clean' AS table_name, count(*) - count(COLUMNS(*))
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'sellers_clean' AS table_name, count(*) - count(COLUMNS(*))
    FROM raw_sellers
    UNION ALL BY NAME
    SELECT 'products_clean' AS table_name, count(*) - count(COLUMNS(*))
    FROM typed_products
    UNION ALL BY NAME
    SELECT 'category_translation_clean' AS table_name, count(*) - count(COLUMNS(*))
    FROM raw_category_translation
)
SELECT * FROM counts UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
