SELECT count(*) AS gap_count,
       count(*) FILTER (approval_date_suspicious_flag) AS suspicious_count,
       count(*) FILTER (NOT approval_date_suspicious_flag) AS minor_count
FROM wide_orders
WHERE order_approved_at > order_delivered_carrier_date
