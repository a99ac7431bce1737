SELECT customer_state,
       count(order_id) AS total_orders,
       mean(delivery_time_days) AS avg_delivery_days,
       count(*) FILTER (delivery_time_days > 60) AS extreme_delay_orders,
       extreme_delay_orders / total_orders AS extreme_delay_rate
FROM wide_orders
WHERE is_delivered AND has_customer
GROUP BY customer_state
ORDER BY avg_delivery_days DESC NULLS LAST, customer_state NULLS FIRST
