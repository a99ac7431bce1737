SELECT seller_state, count(DISTINCT [seller_id]) AS total_sellers, count(DISTINCT order_id) AS total_orders,
       sum(item_total) AS total_revenue, sum(freight_value) AS total_freight_value
FROM wide_lines
GROUP BY ALL
