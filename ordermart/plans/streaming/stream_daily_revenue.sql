SELECT order_date_key, product_category_english, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(item_total) AS total_revenue
FROM wide_lines
GROUP BY ALL
