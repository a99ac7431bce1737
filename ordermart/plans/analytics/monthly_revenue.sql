SELECT year, month, monthname(order_date_key) AS month_name, sum(revenue) AS total_revenue, count(*) AS order_count
FROM wide_orders SEMI JOIN typed_items USING (order_id)
WHERE year IS NOT NULL
GROUP BY ALL
ORDER BY year, month
