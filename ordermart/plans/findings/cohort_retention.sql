WITH purchases AS (
    SELECT customer_unique_id, order_date_key,
           date_trunc('month', min(order_date_key) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
    FROM wide_orders WHERE customer_unique_id IS NOT NULL AND order_date_key IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date_key)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention_rate
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
