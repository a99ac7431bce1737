WITH states AS (
    SELECT customer_state, count(*) AS n, count(*) FILTER (extreme_delivery_delay_flag) AS delays, delays / n AS p,
           1.96::DOUBLE AS z, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS spread
    FROM wide_orders WHERE is_delivered AND has_customer GROUP BY customer_state
)
SELECT customer_state, n AS total_orders, delays AS extreme_delay_orders, p AS extreme_delay_rate,
       if(delays = 0, 0, (p + z * z / (2 * n) - spread) / (1 + z * z / n)) AS rate_low,
       (p + z * z / (2 * n) + spread) / (1 + z * z / n) AS rate_high,
       rate_low > sum(delays) OVER () / sum(n) OVER () AS above_overall
FROM states
