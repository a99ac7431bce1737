SELECT product_id, product_category_name, product_category_english, COLUMNS('_(g|cm|flag)$')
FROM categorised_products
