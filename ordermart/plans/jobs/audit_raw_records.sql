-- The pattern is Unicode white space at either end.
WITH outer_space (pattern) AS (VALUES ('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$')),
stamps (table_name, record_id, texts) AS (
    SELECT 'raw_orders', order_id, [*COLUMNS('.*_(?:timestamp|at|date)$')] FROM raw_orders
    UNION ALL SELECT 'raw_order_items', order_id, [shipping_limit_date] FROM raw_order_items
    UNION ALL SELECT 'raw_order_reviews', review_id, [*COLUMNS('.*_(?:timestamp|date)$')] FROM raw_order_reviews
),
copies (table_name, record_id, copies) AS (
    SELECT 'raw_orders', order_id, count(*) OVER (PARTITION BY t) FROM typed_orders t
    UNION ALL SELECT 'raw_order_items', order_id, count(*) OVER (PARTITION BY t) FROM typed_items t
    UNION ALL SELECT 'raw_order_payments', order_id, count(*) OVER (PARTITION BY t) FROM typed_payments t
    UNION ALL SELECT 'raw_order_reviews', review_id, count(*) OVER (PARTITION BY t) FROM typed_reviews t
    UNION ALL SELECT 'raw_customers', customer_id, count(*) OVER (PARTITION BY t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', product_id, count(*) OVER (PARTITION BY t) FROM typed_products t
),
names (table_name, record_id, text) AS (
    SELECT 'raw_orders', order_id, order_status FROM raw_orders
    UNION ALL SELECT 'raw_customers', customer_id, customer_city FROM raw_customers
),
verdicts (table_name, record_id, failed) AS (
    SELECT table_name, record_id, ['unreadable_timestamp'] FROM stamps
    WHERE texts IS DISTINCT FROM [strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') FOR text IN texts]
    UNION ALL SELECT table_name, record_id, ['duplicate_row'] FROM copies WHERE copies > 1
    UNION ALL SELECT table_name, record_id, ['untidy_text'] FROM names
    WHERE (text = lower(regexp_replace(text, (FROM outer_space), ''))) IS NOT TRUE
    UNION ALL SELECT 'raw_orders', order_id, [
        if(delivery_date_missing_flag, 'delivered_without_date', NULL),
        if(order_delivered_customer_date < order_purchase_timestamp, 'delivered_before_purchase', NULL),
        if(order_delivered_carrier_date < order_approved_at, 'shipped_before_approval', NULL),
        if(approval_date_suspicious_flag, 'suspicious_approval', NULL),
        if(extreme_delivery_delay_flag, 'extreme_delay', NULL)] FROM wide_orders
    UNION ALL SELECT 'raw_order_items', order_id, [
        if(price < 0, 'negative_price', NULL), if(freight_value < 0, 'negative_freight', NULL)] FROM typed_items
    UNION ALL SELECT 'raw_order_payments', order_id, [
        if(payment_installments = 0, 'zero_installments', NULL),
        if(payment_value = 0, 'zero_payment_value', NULL)] FROM typed_payments
    UNION ALL SELECT 'raw_order_reviews', review_id, ['shared_review_id'] FROM typed_reviews WHERE shared_review_id_flag
    UNION ALL SELECT 'raw_products', product_id, [
        if(zero_weight_flag, 'zero_weight', NULL),
        if(0 IN (product_length_cm, product_height_cm, product_width_cm), 'zero_dimension', NULL),
        if(missing_category_flag, 'missing_category', NULL)] FROM typed_products
)
SELECT table_name, record_id, check_name, count(*) AS row_count
FROM (SELECT table_name, record_id, unnest(failed) AS check_name FROM verdicts)
WHERE check_name IS NOT NULL
GROUP BY ALL
