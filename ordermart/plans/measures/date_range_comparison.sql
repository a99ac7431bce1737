SELECT customer_state,
       nullif(count(*) FILTER (year = 2018), 0) AS total_orders,
       nullif(count(*) FILTER (year = 2017), 0) AS orders_py,
       coalesce(total_orders, 0) / orders_py - 1 AS orders_yoy_pct,
       sum(revenue) FILTER (year = 2018) AS total_revenue,
       sum(revenue) FILTER (year = 2017) AS revenue_py,
       coalesce(total_revenue, 0) / nullif(revenue_py, 0) - 1 AS revenue_yoy_pct
FROM wide_orders
WHERE year IN (2017, 2018) AND month <= 8
GROUP BY customer_state
