WITH key_lists (table_name, key_column, keys) AS (
    SELECT 'raw_orders', 'order_id', list(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'customer_id', list(customer_id) FROM raw_customers
    UNION ALL SELECT 'raw_sellers', 'seller_id', list(seller_id) FROM raw_sellers
    UNION ALL SELECT 'raw_products', 'product_id', list(product_id) FROM raw_products
    UNION ALL SELECT 'raw_category_translation', 'product_category_name', list(product_category_name)
        FROM raw_category_translation
    UNION ALL SELECT 'orders_after_append', 'order_id', list(order_id)
        FROM (FROM raw_orders UNION ALL BY NAME FROM raw_order_updates)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key) AS nth
    FROM (SELECT table_name, unnest(keys) AS key FROM key_lists)
)
SELECT table_name, key_column,
       count(nth) FILTER (key IS NULL) AS null_key_rows,
       count(key) FILTER (nth = 2) AS repeated_keys,
       count(key) FILTER (nth > 1) AS surplus_rows,
       null_key_rows + surplus_rows = 0 AS passed
FROM key_lists LEFT JOIN numbered USING (table_name)
GROUP BY table_name, key_column
