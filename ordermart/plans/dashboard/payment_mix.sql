SELECT year, customer_state, payment_type, count(*) AS payment_rows, sum(payment_value) AS total_value,
       total_value / nullif(sum(sum(payment_value)) OVER (PARTITION BY year, customer_state), 0) AS value_share
FROM typed_payments JOIN wide_orders USING (order_id)
GROUP BY year, customer_state, payment_type
