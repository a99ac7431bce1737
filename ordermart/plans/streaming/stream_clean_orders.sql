SELECT order_date_key, count(*) AS total_orders,
       count(*) FILTER (delivery_date_missing_flag) AS missing_delivery_orders,
       count(*) FILTER (approval_date_suspicious_flag) AS suspicious_approval_orders,
       count(*) FILTER (extreme_delivery_delay_flag) AS extreme_delay_orders
FROM wide_orders
GROUP BY ALL
