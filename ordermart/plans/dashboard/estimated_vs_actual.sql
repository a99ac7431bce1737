SELECT year, month, avg(estimated_delivery_days) AS avg_estimated_delivery_days,
       avg(delivery_time_days) AS avg_delivery_days
FROM wide_orders
WHERE year IS NOT NULL
GROUP BY ALL
