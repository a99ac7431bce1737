-- Each order id spreads, review by review, to the larger ids that it can reach.
WITH pairs AS (
    SELECT DISTINCT review_id, order_id FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
),
members AS (
    WITH RECURSIVE reached (order_id, origin) AS (
        SELECT order_id, order_id FROM pairs
        QUALIFY order_id = min(order_id) OVER (PARTITION BY review_id)
        UNION
        SELECT there.order_id, origin
        FROM reached JOIN pairs here USING (order_id) JOIN pairs there USING (review_id)
        WHERE there.order_id > origin
    )
    SELECT order_id, min(origin) AS bundle_id FROM reached GROUP BY ALL
),
sizes AS (
    SELECT bundle_id, count(DISTINCT order_id) AS bundle_orders, count(DISTINCT review_id) AS bundle_reviews
    FROM members JOIN pairs USING (order_id) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (bundle_id)
