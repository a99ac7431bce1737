-- A full rebuild from the latest version of every order.
SELECT year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (order_status = 'delivered') AS delivered_orders,
       sum(price + freight_value) AS total_revenue
FROM latest_orders LEFT JOIN typed_items USING (order_id)
WHERE year BETWEEN 2016 AND 2018
GROUP BY ALL
