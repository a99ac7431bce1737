SELECT seller_id, seller_state, count(*) AS order_count, sum(revenue) AS total_revenue
FROM (
    SELECT seller_id, seller_state, order_id, sum(item_total) AS revenue
    FROM wide_lines WHERE known_seller_id IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
ORDER BY round(total_revenue, 2) DESC NULLS LAST, seller_id
LIMIT 10
