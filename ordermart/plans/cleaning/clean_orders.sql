SELECT order_id, customer_id, order_status, COLUMNS('_(timestamp|at|date)$'),
       delivery_date_missing_flag, approval_date_suspicious_flag, delivery_time_days, extreme_delivery_delay_flag
FROM wide_orders
