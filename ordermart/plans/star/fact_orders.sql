SELECT order_id, customer_id, order_date_key, order_status, COLUMNS('_(timestamp|at|date)$'),
       delivery_time_days, COLUMNS('_flag$'),
       paid AS total_payment_value,
       (SELECT nullif(count(*), 0) FROM raw_order_payments p WHERE p.order_id = o.order_id) AS payment_count,
       score AS avg_review_score,
       (SELECT nullif(count(*), 0) FROM raw_order_reviews r WHERE r.order_id = o.order_id) AS review_count
FROM wide_orders o
