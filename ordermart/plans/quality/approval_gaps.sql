SELECT order_id, order_approved_at, order_delivered_carrier_date,
       date_diff('second', order_delivered_carrier_date, order_approved_at) AS gap_seconds
FROM typed_orders
WHERE gap_seconds > 0
