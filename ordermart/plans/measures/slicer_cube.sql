WITH per_order AS (
    SELECT o.*, (SELECT list([seller_id]) FROM typed_items i WHERE i.order_id = o.order_id) AS sellers
    FROM wide_orders o
)
SELECT CASE WHEN grouping(year) = 0 AND grouping(customer_state) = 0 THEN 'year_state'
            WHEN grouping(year) = 0 THEN 'year'
            WHEN grouping(customer_state) = 0 THEN 'state'
            ELSE 'all'
       END AS level,
       year, customer_state, count(*) AS total_orders, sum(revenue) AS total_revenue,
       total_revenue / total_orders AS average_order_value,
       nullif(list_unique(flatten(list(sellers))), 0)::BIGINT AS total_sellers,
       count(DISTINCT [customer_unique_id]) AS total_unique_customers
FROM per_order
GROUP BY CUBE (year, customer_state)
HAVING count(*) > 0
