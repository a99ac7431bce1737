WITH totals AS (
    SELECT order_id, order_status,
           (SELECT sum(price::VARCHAR::DECIMAL(18, 2) + freight_value::VARCHAR::DECIMAL(18, 2))
            FROM typed_items i WHERE i.order_id = o.order_id) AS owed,
           (SELECT sum(payment_value::VARCHAR::DECIMAL(18, 2))
            FROM typed_payments p WHERE p.order_id = o.order_id) AS paid
    FROM raw_orders o
)
SELECT order_id, order_status,
       CASE WHEN owed IS NULL THEN 'no_line_total' WHEN paid IS NULL THEN 'no_payment_total'
            WHEN paid > owed THEN 'overpaid' ELSE 'underpaid' END AS issue,
       owed::DOUBLE AS line_total, paid::DOUBLE AS payment_total, (paid - owed)::DOUBLE AS difference
FROM totals
WHERE (paid = owed) IS NOT TRUE
