SELECT year, delivery_bucket, delivery_bucket_sort, count(*) AS total_orders, avg(score) AS avg_review_score
FROM wide_orders
GROUP BY ALL
