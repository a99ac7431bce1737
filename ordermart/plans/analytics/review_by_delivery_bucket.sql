-- The unknown bucket has sort key 5 and comes first here.
SELECT delivery_bucket, count(*) AS order_count, avg(score) AS avg_review_score
FROM wide_orders
GROUP BY delivery_bucket, delivery_bucket_sort
ORDER BY nullif(delivery_bucket_sort, 5) NULLS FIRST
