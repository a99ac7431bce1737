-- A person is counted at their first order, and a repeat customer at their second.
WITH numbered AS (
    SELECT year, customer_state,
           row_number() OVER (PARTITION BY customer_state, customer_unique_id, year) AS nth_in_year,
           row_number() OVER (PARTITION BY customer_state, customer_unique_id) AS nth_ever
    FROM wide_orders
)
SELECT year, customer_state,
       count(*) FILTER (nth_in_year = 1) AS total_unique_customers,
       nullif(count(*) FILTER (nth_in_year = 2), 0) AS repeat_customers,
       total_unique_customers - coalesce(repeat_customers, 0) AS one_time_customers,
       repeat_customers / total_unique_customers AS repeat_customer_rate,
       nullif(sum(count(*) FILTER (nth_ever = 2)) OVER state, 0) / sum(count(*) FILTER (nth_ever = 1)) OVER state
           AS repeat_customer_rate_all_time
FROM numbered
GROUP BY year, customer_state
WINDOW state AS (PARTITION BY customer_state)
