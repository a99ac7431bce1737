SELECT order_id, order_approved_at, order_delivered_carrier_date,
       date_diff('second', order_delivered_carrier_date, order_approved_at) AS gap_seconds
FROM wide_orders
WHERE approval_date_suspicious_flag
ORDER BY gap_seconds DESC, order_id
LIMIT 15
