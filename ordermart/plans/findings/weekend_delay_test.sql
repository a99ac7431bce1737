WITH arrivals AS (
    SELECT customer_state, delivery_time_days AS days, dayname(order_date_key) IN ('Friday', 'Saturday') AS weekend
    FROM wide_orders
    WHERE delivery_time_days IS NOT NULL
)
SELECT if(grouping(customer_state) = 1, 'all', 'state') AS level, customer_state,
       count(*) FILTER (weekend) AS weekend_orders,
       count(*) FILTER (NOT weekend) AS other_orders,
       avg(days) FILTER (weekend) - avg(days) FILTER (NOT weekend) AS difference_days,
       sqrt(var_samp(days) FILTER (weekend) / weekend_orders + var_samp(days) FILTER (NOT weekend) / other_orders)
           AS standard_error,
       difference_days > 1.96 * standard_error AS weekend_slower
FROM arrivals
GROUP BY ROLLUP (customer_state)
