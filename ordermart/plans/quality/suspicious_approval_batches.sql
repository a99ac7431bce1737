WITH suspicious AS (
    SELECT order_approved_at::DATE AS approval_date, order_approved_at
    FROM wide_orders WHERE approval_date_suspicious_flag
)
SELECT approval_date, count(*) AS suspicious_orders,
       (SELECT count(*) FROM typed_orders o WHERE o.order_approved_at::DATE = approval_date) AS approved_orders,
       count(*) / sum(count(*)) OVER () AS share_of_suspicious,
       min(order_approved_at) AS first_approved_at, max(order_approved_at) AS last_approved_at
FROM suspicious
GROUP BY approval_date
