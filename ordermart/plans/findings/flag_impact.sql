SELECT flag_name, flag_value, count(*) AS total_orders, sum(revenue) AS total_revenue,
       avg(delivery_time_days) AS avg_delivery_days, avg(score) AS avg_review_score
FROM wide_orders UNPIVOT (flag_value FOR flag_name IN (COLUMNS('_flag$')))
GROUP BY ALL
