WITH flags (flag_name, true_count, row_count) AS (
    SELECT 'delivery_date_missing_flag', count(*) FILTER (delivery_date_missing_flag), count(*) FROM wide_orders
    UNION ALL
    SELECT 'approval_date_suspicious_flag', count(*) FILTER (approval_date_suspicious_flag), count(*)
    FROM wide_orders
    UNION ALL
    SELECT 'extreme_delivery_delay_flag', count(*) FILTER (extreme_delivery_delay_flag), count(*) FROM wide_orders
    UNION ALL SELECT 'shared_review_id_flag', count(*) FILTER (shared_review_id_flag), count(*) FROM typed_reviews
    UNION ALL SELECT 'zero_weight_flag', count(*) FILTER (zero_weight_flag), count(*) FROM typed_products
    UNION ALL SELECT 'missing_category_flag', count(*) FILTER (missing_category_flag), count(*) FROM typed_products
)
SELECT flag_name, true_count, row_count - true_count AS false_count FROM flags
