WITH categories AS (
    SELECT product_category_english,
           sum(item_total) AS revenue,
           sum(item_total) / count(DISTINCT order_id) AS average_order_value_by_category,
           sum(item_total) AS total_revenue,
           count(DISTINCT order_id)::DOUBLE AS total_orders_by_category,
           sum(item_total) / (SELECT count(*) FROM raw_orders) AS average_order_value,
           sum(freight_value) AS total_freight_value
    FROM wide_lines GROUP BY product_category_english
)
SELECT metric, product_category_english, value,
       rank() OVER (
           PARTITION BY metric ORDER BY round(if(metric = 'average_order_value', revenue, value), 2) DESC NULLS LAST
       )::INT AS rank,
       average_order_value_by_category
FROM categories UNPIVOT INCLUDE NULLS (
    value FOR metric IN (total_revenue, total_orders_by_category, average_order_value, total_freight_value))
