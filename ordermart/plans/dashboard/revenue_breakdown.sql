SELECT year, 'category' AS breakdown, product_category_english AS member,
       sum(item_total) AS total_revenue, count(DISTINCT order_id) AS order_count
FROM wide_lines GROUP BY ALL
UNION ALL
SELECT year, 'customer_state', customer_state, sum(item_total), count(DISTINCT order_id)
FROM wide_lines GROUP BY ALL
