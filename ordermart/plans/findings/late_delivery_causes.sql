WITH arrivals AS (
    SELECT customer_state,
           order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late,
           order_delivered_carrier_date AS handover,
           (SELECT min(shipping_limit_date) FROM typed_items i WHERE i.order_id = o.order_id) AS deadline
    FROM wide_orders o
    WHERE days_late IS NOT NULL
)
SELECT customer_state, count(*) AS total_orders,
       count(*) FILTER (days_late > 0) AS late_orders,
       late_orders / total_orders AS late_rate,
       avg(days_late) FILTER (days_late > 0) AS avg_days_late,
       count(*) FILTER (days_late > 0 AND handover > deadline) AS seller_late_orders,
       count(*) FILTER (days_late > 0 AND handover <= deadline) AS carrier_late_orders,
       late_orders - seller_late_orders - carrier_late_orders AS unexplained_late_orders
FROM arrivals
GROUP BY customer_state
