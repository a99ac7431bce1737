WITH served AS (
    SELECT seller_id, seller_state, order_id, sum(item_total) AS own_revenue
    FROM wide_lines WHERE known_seller_id IS NOT NULL GROUP BY ALL
)
SELECT seller_id, seller_state, count(*) AS order_count, sum(own_revenue) AS total_revenue,
       avg(delivery_time_days) AS avg_delivery_days,
       count(*) FILTER (delivery_time_days > 60) AS extreme_delay_orders, avg(score) AS avg_review_score
FROM served JOIN wide_orders USING (order_id)
GROUP BY ALL
