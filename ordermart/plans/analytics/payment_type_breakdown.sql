WITH per_order AS (
    SELECT payment_type, order_id, count(*) AS payments, sum(payment_value) AS paid,
           sum(payment_installments) AS installments, count(payment_installments) AS with_installments
    FROM typed_payments GROUP BY ALL
)
SELECT payment_type, sum(payments)::BIGINT AS payment_rows, count(order_id) AS distinct_orders,
       sum(paid) AS total_value,
       trunc(sum(installments) / sum(with_installments))::INT AS avg_installments,
       sum(installments) / sum(with_installments) AS avg_installments_exact
FROM per_order
GROUP BY ALL
ORDER BY round(total_value, 6) DESC NULLS LAST, payment_type NULLS FIRST
