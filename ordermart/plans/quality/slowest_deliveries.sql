SELECT order_id, delivery_time_days
FROM wide_orders
WHERE delivery_time_days IS NOT NULL
ORDER BY delivery_time_days DESC, order_id
LIMIT 15
