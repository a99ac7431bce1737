WITH table_rows AS (
    SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
    UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', count(*) FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', count(*) FROM raw_order_reviews
    UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_sellers', count(*) FROM raw_sellers
    UNION ALL SELECT 'raw_products', count(*) FROM raw_products
    UNION ALL SELECT 'raw_category_translation', count(*) FROM raw_category_translation
)
SELECT table_name, column_name, position, data_type,
       count(value) AS non_null_count,
       row_count - count(value) AS null_count,
       if(is_timestamp_text,
          count(value) FILTER (strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM value),
          NULL) AS unparsed_count
FROM core_columns
JOIN table_rows USING (table_name)
LEFT JOIN core_cells USING (table_name, column_name)
GROUP BY table_name, column_name, position, data_type, row_count, is_timestamp_text
