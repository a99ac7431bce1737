-- The pattern is Unicode white space at either end.
WITH outer_space (pattern) AS (VALUES ('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$'))
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, count(*) AS row_count,
       count(*) - count(*) FILTER (order_status = lower(regexp_replace(order_status, (FROM outer_space), '')))
           AS untidy_count
FROM raw_orders
UNION ALL
SELECT 'raw_customers', 'customer_city', count(*),
       count(*) - count(*) FILTER (customer_city = lower(regexp_replace(customer_city, (FROM outer_space), '')))
FROM raw_customers
