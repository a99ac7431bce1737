SELECT 'negative_price' AS check_name, 'raw_order_items' AS table_name, count(*) AS row_count
    FROM typed_items WHERE price < 0
UNION ALL SELECT 'negative_freight', 'raw_order_items', count(*) FROM typed_items WHERE freight_value < 0
UNION ALL SELECT 'zero_installments', 'raw_order_payments', count(*)
    FROM typed_payments WHERE payment_installments = 0
UNION ALL SELECT 'zero_payment_value', 'raw_order_payments', count(*) FROM typed_payments WHERE payment_value = 0
UNION ALL SELECT 'zero_weight', 'raw_products', count(*) FROM typed_products WHERE zero_weight_flag
UNION ALL SELECT 'zero_dimension', 'raw_products', count(*)
    FROM typed_products WHERE 0 IN (product_length_cm, product_height_cm, product_width_cm)
