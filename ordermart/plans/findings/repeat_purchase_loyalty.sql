WITH purchases AS (SELECT order_id, customer_unique_id, order_purchase_timestamp AS purchased FROM wide_orders),
pairs AS (
    SELECT o.*, e.order_id AS earlier_id, e.purchased AS earlier_purchased
    FROM purchases o JOIN purchases e ON e.customer_unique_id = o.customer_unique_id AND e.purchased < o.purchased
),
sellers AS (SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE seller_id IS NOT NULL),
known AS (FROM sellers INTERSECT SELECT p.order_id, seller_id FROM pairs p JOIN sellers s ON s.order_id = earlier_id)
SELECT order_id, customer_unique_id, count(*) AS earlier_orders,
       floor(epoch(purchased - max(earlier_purchased)) / 86400)::INT AS days_since_previous,
       (SELECT count(*) FROM sellers s WHERE s.order_id = p.order_id) AS seller_count,
       (SELECT count(*) FROM known k WHERE k.order_id = p.order_id) AS known_sellers
FROM pairs p
GROUP BY order_id, customer_unique_id, purchased
