WITH stages (stage) AS (
    VALUES ('raw'), ('fact'), ('with_product'), ('with_seller'), ('with_customer'), ('in_calendar')
),
offered (stage, kept, amount) AS (
    SELECT 'raw', true, price + freight_value FROM typed_items
    UNION ALL
    SELECT 'fact', (order_id IN (SELECT order_id FROM raw_orders)) IS TRUE, price + freight_value FROM typed_items
    UNION ALL SELECT 'with_product', product_category_english IS NOT NULL, item_total FROM wide_lines
    UNION ALL SELECT 'with_seller', known_seller_id IS NOT NULL, item_total FROM wide_lines
    UNION ALL SELECT 'with_customer', has_customer, item_total FROM wide_lines
    UNION ALL SELECT 'in_calendar', year IS NOT NULL, item_total FROM wide_lines
)
SELECT stage,
       count(*) FILTER (kept) AS line_count, coalesce(sum(amount) FILTER (kept), 0) AS total_revenue,
       count(*) FILTER (NOT kept) AS lost_lines, coalesce(sum(amount) FILTER (NOT kept), 0) AS lost_revenue
FROM stages LEFT JOIN offered USING (stage)
GROUP BY ALL
