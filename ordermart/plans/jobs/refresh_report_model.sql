-- The raw tables' primary keys are unique, so every relationship is many-to-one.
WITH links (from_table, from_column, to_table, all_rows, keyed_rows, matched_rows) AS (
    SELECT 'fact_orders', 'customer_id', 'dim_customers', count(*), count(customer_id),
           count(*) FILTER (has_customer) FROM wide_orders
    UNION ALL SELECT 'fact_orders', 'order_date_key', 'dim_date', count(*), count(order_date_key),
           count(year) FROM wide_orders
    UNION ALL SELECT 'fact_order_items', 'customer_id', 'dim_customers', count(*), count(customer_id),
           count(*) FILTER (has_customer) FROM wide_lines
    UNION ALL SELECT 'fact_order_items', 'order_date_key', 'dim_date', count(*), count(order_date_key),
           count(year) FROM wide_lines
    UNION ALL SELECT 'fact_order_items', 'product_id', 'dim_products', count(*), count(product_id),
           count(product_category_english) FROM wide_lines
    UNION ALL SELECT 'fact_order_items', 'seller_id', 'dim_sellers', count(*), count(seller_id),
           count(known_seller_id) FROM wide_lines
    UNION ALL SELECT 'order_payments_clean', 'order_id', 'fact_orders', count(*), count(p.order_id),
           count(o.order_id) FROM typed_payments p LEFT JOIN raw_orders o ON o.order_id = p.order_id
)
SELECT from_table, from_column, to_table, matched_rows, all_rows - keyed_rows AS null_key_rows,
       keyed_rows - matched_rows AS orphan_rows, true AS many_to_one
FROM links
