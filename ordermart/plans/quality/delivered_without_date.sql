SELECT * EXCLUDE (customer_id, order_estimated_delivery_date)
FROM typed_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
