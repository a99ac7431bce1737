-- A person is counted at their first order, and a repeat customer at their second.
WITH numbered AS (
    SELECT customer_unique_id, row_number() OVER (PARTITION BY customer_unique_id) AS nth
    FROM wide_orders WHERE has_customer
)
SELECT count(customer_unique_id) FILTER (nth = 1) AS total_unique_customers,
       sum((nth = 2)::INT)::BIGINT AS repeat_customers,
       repeat_customers / nullif(total_unique_customers, 0) AS repeat_customer_rate
FROM numbered
