WITH sales AS (
    SELECT year, product_category_english, sum(item_total) AS total_revenue,
           count(DISTINCT order_id) AS total_orders_by_category
    FROM wide_lines GROUP BY ALL
),
years AS (SELECT year, count(*) AS total_orders FROM wide_orders GROUP BY ALL)
SELECT sales.*, total_orders, total_revenue / total_orders AS average_order_value
FROM sales JOIN years ON years.year IS NOT DISTINCT FROM sales.year
