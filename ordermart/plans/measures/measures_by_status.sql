WITH statuses AS (
    SELECT order_status, count(*) AS total_orders, sum(paid) AS total_payment_value,
           nullif(count(*) FILTER (extreme_delivery_delay_flag), 0) AS extreme_delay_orders,
           nullif(sum(count(*) FILTER (is_delivered)) OVER (), 0)::BIGINT AS delivered_orders,
           sum(sum(revenue)) OVER () AS total_revenue
    FROM wide_orders GROUP BY order_status
)
SELECT *, extreme_delay_orders / delivered_orders AS delivery_delay_rate FROM statuses
