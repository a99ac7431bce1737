SELECT (3 - grouping(product_category_english) - grouping(seller_state) - grouping(customer_state))::INT AS level,
       product_category_english, seller_state, customer_state, sum(item_total) AS total_revenue
FROM wide_lines
GROUP BY ROLLUP (product_category_english, seller_state, customer_state)
HAVING count(*) > 0
