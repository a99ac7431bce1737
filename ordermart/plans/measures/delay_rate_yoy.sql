WITH rates AS (
    SELECT customer_state, shown_year AS year,
           nullif(count(*) FILTER (o.year = shown_year AND extreme_delivery_delay_flag), 0)
               / nullif(count(*) FILTER (o.year = shown_year AND is_delivered), 0) AS delivery_delay_rate
    FROM (SELECT *, unnest([2016, 2017, 2018]) AS shown_year FROM wide_orders WHERE year IS NOT NULL) o
    GROUP BY customer_state, shown_year
)
SELECT *,
       lag(delivery_delay_rate) OVER (PARTITION BY customer_state ORDER BY year) AS delivery_delay_rate_py,
       list_sum([delivery_delay_rate, -delivery_delay_rate_py]) AS delivery_delay_rate_point_diff,
       if(delivery_delay_rate_point_diff > 0, '#FF5C5C', '#00D9A3') AS delivery_delay_rate_color
FROM rates
