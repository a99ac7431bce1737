WITH counts (table_name, row_count, distinct_rows) AS (
    SELECT 'raw_orders', count(*), count(DISTINCT t) FROM typed_orders t
    UNION ALL SELECT 'raw_order_items', count(*), count(DISTINCT t) FROM typed_items t
    UNION ALL SELECT 'raw_order_payments', count(*), count(DISTINCT t) FROM typed_payments t
    UNION ALL SELECT 'raw_order_reviews', count(*), count(DISTINCT t) FROM typed_reviews t
    UNION ALL SELECT 'raw_customers', count(*), count(DISTINCT t) FROM raw_customers t
    UNION ALL SELECT 'raw_sellers', count(*), count(DISTINCT t) FROM raw_sellers t
    UNION ALL SELECT 'raw_products', count(*), count(DISTINCT t) FROM typed_products t
    UNION ALL SELECT 'raw_category_translation', count(*), count(DISTINCT t) FROM raw_category_translation t
)
SELECT table_name, row_count, row_count - distinct_rows AS duplicate_rows FROM counts
