SELECT sum(revenue) AS total_revenue,
       nullif(count(*), 0) AS total_orders,
       total_revenue / total_orders AS average_order_value,
       (SELECT sum(freight_value) FROM wide_lines) AS total_freight_value,
       nullif(count(*) FILTER (is_delivered), 0) AS delivered_orders,
       nullif(count(*) FILTER (delivery_time_days > 60), 0) AS extreme_delay_orders,
       extreme_delay_orders / delivered_orders AS delivery_delay_rate,
       avg(delivery_time_days) AS avg_delivery_days,
       avg(estimated_delivery_days) AS avg_estimated_delivery_days,
       avg(score) AS avg_review_score,
       (SELECT nullif(count(DISTINCT [seller_id]), 0) FROM wide_lines) AS total_sellers,
       (SELECT nullif(count(DISTINCT order_id), 0) FROM wide_lines) AS total_orders_by_category
FROM wide_orders
