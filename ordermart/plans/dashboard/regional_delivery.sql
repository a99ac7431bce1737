SELECT if(has_customer, concat(customer_state, ', Brazil'), NULL) AS state_location,
       nullif(count(*) FILTER (is_delivered), 0) AS delivered_orders,
       nullif(count(*) FILTER (delivery_time_days > 60), 0) AS extreme_delay_orders,
       extreme_delay_orders / delivered_orders AS delivery_delay_rate,
       avg(delivery_time_days) AS avg_delivery_days
FROM wide_orders
GROUP BY state_location
