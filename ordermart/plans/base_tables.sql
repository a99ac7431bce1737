-- Common tables that every query's SQL can read. They restate cleaning and the facts in DuckDB's
-- dialect, by other means than the library uses, so that the two are unlikely to share a mistake.
-- A timestamp is valid if formatting the parsed value gives the text back.
WITH
typed_orders AS (
    SELECT order_id, customer_id, order_status,
           if(strftime(try_cast(COLUMNS('.*_(?:timestamp|at|date)$') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                  = COLUMNS('.*_(?:timestamp|at|date)$'),
              try_cast(COLUMNS('.*_(?:timestamp|at|date)$') AS TIMESTAMP), NULL) AS "\0"
    FROM raw_orders
),
typed_updates AS (
    SELECT update_id, exported_at, order_id, customer_id, order_status,
           if(strftime(try_cast(COLUMNS('order_.*_(?:timestamp|at|date)$') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                  = COLUMNS('order_.*_(?:timestamp|at|date)$'),
              try_cast(COLUMNS('order_.*_(?:timestamp|at|date)$') AS TIMESTAMP), NULL) AS "\0"
    FROM (SELECT DISTINCT * FROM raw_order_updates)
),
typed_items AS (
    SELECT * REPLACE (
        if(strftime(try_cast(shipping_limit_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = shipping_limit_date,
           try_cast(shipping_limit_date AS TIMESTAMP), NULL) AS shipping_limit_date,
        if(isnan(price), NULL, price) AS price,
        if(isnan(freight_value), NULL, freight_value) AS freight_value)
    FROM raw_order_items
),
typed_payments AS (
    SELECT * REPLACE (if(isnan(payment_value), NULL, payment_value) AS payment_value) FROM raw_order_payments
),
typed_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           if(strftime(try_cast(COLUMNS('.*_(?:date|timestamp)$') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                  = COLUMNS('.*_(?:date|timestamp)$'),
              try_cast(COLUMNS('.*_(?:date|timestamp)$') AS TIMESTAMP), NULL) AS "\0",
           count(*) OVER (PARTITION BY review_id) > 1 AS shared_review_id_flag
    FROM raw_order_reviews
),
typed_products AS (
    SELECT product_id, product_category_name,
           if(isnan(COLUMNS('.*_(?:lenght|qty|g|cm)$')), NULL, COLUMNS('.*_(?:lenght|qty|g|cm)$')) AS "\0",
           product_weight_g IS NOT DISTINCT FROM 0 AS zero_weight_flag,
           product_category_name IS NULL AS missing_category_flag
    FROM raw_products
),
-- Every version of every order with its flags. The rows of the full export have no update id.
order_versions AS (
    SELECT *,
           floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS delivery_time_days,
           (order_status = 'delivered' AND order_delivered_customer_date IS NULL) IS TRUE
               AS delivery_date_missing_flag,
           (order_approved_at > order_delivered_carrier_date + INTERVAL 168 HOUR) IS TRUE
               AS approval_date_suspicious_flag,
           (order_delivered_customer_date >= order_purchase_timestamp + INTERVAL 61 DAY) IS TRUE
               AS extreme_delivery_delay_flag
    FROM (FROM typed_orders UNION ALL BY NAME FROM typed_updates)
),
latest_orders AS (
    SELECT *, count(*) FILTER (update_id IS NULL) OVER (PARTITION BY order_id) > 0 AS in_full_export
    FROM order_versions
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
),
categorised_products AS (
    SELECT typed_products.*, coalesce(product_category_name_english, 'unknown') AS product_category_english
    FROM typed_products LEFT JOIN raw_category_translation USING (product_category_name)
),
calendar_days AS (
    SELECT range::DATE AS date_key FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY)
),
calendar_months AS (SELECT DISTINCT year(date_key)::INT AS year, month(date_key)::INT AS month FROM calendar_days),
-- One wide row per order. `year` and `month` are null outside the calendar.
wide_orders AS (
    SELECT o.* EXCLUDE (update_id, exported_at),
           order_purchase_timestamp::DATE AS order_date_key,
           if(year(order_date_key) IN (2016, 2017, 2018), year(order_date_key), NULL)::INT AS year,
           if(year(order_date_key) IN (2016, 2017, 2018), month(order_date_key), NULL)::INT AS month,
           (order_estimated_delivery_date::DATE - order_date_key)::INT AS estimated_delivery_days,
           coalesce(1 + (delivery_time_days > 7)::INT + (delivery_time_days > 14)::INT
                      + (delivery_time_days > 30)::INT, 5) AS delivery_bucket_sort,
           ['0-7 days', '8-14 days', '15-30 days', '30+ days', 'Unknown / Not Delivered'][delivery_bucket_sort]
               AS delivery_bucket,
           order_status IS NOT DISTINCT FROM 'delivered' AS is_delivered,
           c.customer_id IS NOT NULL AS has_customer,
           customer_unique_id,
           customer_state,
           (SELECT sum(price + freight_value) FROM typed_items i WHERE i.order_id = o.order_id) AS revenue,
           (SELECT sum(payment_value) FROM typed_payments p WHERE p.order_id = o.order_id) AS paid,
           (SELECT avg(review_score) FROM raw_order_reviews r WHERE r.order_id = o.order_id) AS score
    FROM order_versions o LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
    WHERE update_id IS NULL
),
-- One wide row per line of a known order.
wide_lines AS (
    SELECT i.*, price + freight_value AS item_total,
           customer_id, order_date_key, year, month, has_customer, customer_state,
           product_category_english, s.seller_id AS known_seller_id, seller_state
    FROM typed_items i
    JOIN wide_orders USING (order_id)
    LEFT JOIN categorised_products USING (product_id)
    LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
),
-- The columns of the eight core tables, and all their cells as text.
core_columns AS (
    SELECT table_name, column_name, ordinal_position::INT AS position,
           map(['VARCHAR', 'INTEGER', 'BIGINT', 'DOUBLE'], ['string', 'int', 'bigint', 'double'])[data_type]
               AS data_type,
           regexp_matches(column_name, '_(timestamp|at|date)$') AS is_timestamp_text
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND table_name NOT IN ('raw_geolocation', 'raw_order_updates')
),
core_cells AS (
    SELECT table_name, column_name, value
    FROM (
        SELECT 'raw_orders' AS table_name, COLUMNS(*)::VARCHAR FROM raw_orders
        UNION ALL BY NAME SELECT 'raw_order_items' AS table_name, COLUMNS(*)::VARCHAR FROM raw_order_items
        UNION ALL BY NAME SELECT 'raw_order_payments' AS table_name, COLUMNS(*)::VARCHAR FROM raw_order_payments
        UNION ALL BY NAME SELECT 'raw_order_reviews' AS table_name, COLUMNS(*)::VARCHAR FROM raw_order_reviews
        UNION ALL BY NAME SELECT 'raw_customers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_customers
        UNION ALL BY NAME SELECT 'raw_sellers' AS table_name, COLUMNS(*)::VARCHAR FROM raw_sellers
        UNION ALL BY NAME SELECT 'raw_products' AS table_name, COLUMNS(*)::VARCHAR FROM raw_products
        UNION ALL BY NAME
            SELECT 'raw_category_translation' AS table_name, COLUMNS(*)::VARCHAR FROM raw_category_translation
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    JOIN core_columns USING (table_name, column_name)
    WHERE NOT (data_type = 'double' AND value LIKE '%nan')
)
