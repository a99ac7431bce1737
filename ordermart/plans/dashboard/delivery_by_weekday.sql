SELECT isodow(date_key)::INT AS weekday_number, dayname(date_key) AS weekday_name,
       count(*) AS total_orders, avg(delivery_time_days) AS avg_delivery_days
FROM wide_orders LEFT JOIN calendar_days ON date_key = order_date_key
GROUP BY ALL
ORDER BY weekday_number NULLS LAST
