SELECT order_id,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN in_full_export THEN 'updated' ELSE 'inserted' END AS change,
       update_id, customer_id, order_status, COLUMNS('^order_.*_(timestamp|at|date)$'),
       delivery_time_days, COLUMNS('_flag$')
FROM latest_orders
