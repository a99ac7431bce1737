-- A repeated key has a second row, and every row after the first is surplus.
SELECT 'raw_orders' AS table_name, 'order_id' AS key_name,
       count(*) FILTER (nth = 2) AS repeated_keys, count(*) FILTER (nth > 1) AS surplus_rows
FROM (SELECT row_number() OVER (PARTITION BY order_id) AS nth FROM raw_orders)
UNION ALL
SELECT 'raw_order_reviews', 'review_id', count(*) FILTER (nth = 2), count(*) FILTER (nth > 1)
FROM (SELECT row_number() OVER (PARTITION BY review_id) AS nth FROM raw_order_reviews)
UNION ALL
SELECT 'raw_order_reviews', 'order_id', count(*) FILTER (nth = 2), count(*) FILTER (nth > 1)
FROM (SELECT row_number() OVER (PARTITION BY order_id) AS nth FROM raw_order_reviews)
UNION ALL
SELECT 'raw_order_items', 'order_id,order_item_id', count(*) FILTER (nth = 2), count(*) FILTER (nth > 1)
FROM (SELECT row_number() OVER (PARTITION BY order_id, order_item_id) AS nth FROM raw_order_items)
