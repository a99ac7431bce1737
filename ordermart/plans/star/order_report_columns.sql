SELECT order_id, estimated_delivery_days, round(score)::INT AS review_score_whole,
       delivery_bucket, delivery_bucket_sort
FROM wide_orders
