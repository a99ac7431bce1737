SELECT 'orders_clean' AS table_name, count(*) AS row_count, 12 AS column_count,
       5 * count(*) - list_sum([count(order_purchase_timestamp), count(order_approved_at),
                                count(order_delivered_carrier_date), count(order_delivered_customer_date),
                                count(order_estimated_delivery_date)])::BIGINT AS null_timestamps,
       count(*) FILTER (delivery_date_missing_flag OR approval_date_suspicious_flag
                        OR extreme_delivery_delay_flag) AS flagged_rows
FROM wide_orders
UNION ALL SELECT 'order_items_clean', count(*), 7, count(*) - count(shipping_limit_date), 0 FROM typed_items
UNION ALL SELECT 'order_payments_clean', count(*), 5, 0, 0 FROM typed_payments
UNION ALL SELECT 'order_reviews_clean', count(*), 8,
                 2 * count(*) - count(review_creation_date) - count(review_answer_timestamp),
                 count(*) FILTER (shared_review_id_flag) FROM typed_reviews
UNION ALL SELECT 'customers_clean', count(*), 5, 0, 0 FROM raw_customers
UNION ALL SELECT 'sellers_clean', count(*), 4, 0, 0 FROM raw_sellers
UNION ALL SELECT 'products_clean', count(*), 11, 0,
                 count(*) FILTER (zero_weight_flag OR missing_category_flag) FROM typed_products
UNION ALL SELECT 'category_translation_clean', count(*), 2, 0, 0 FROM raw_category_translation
