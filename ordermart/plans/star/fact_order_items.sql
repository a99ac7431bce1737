SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_date_key,
       price, freight_value, item_total, shipping_limit_date
FROM wide_lines
