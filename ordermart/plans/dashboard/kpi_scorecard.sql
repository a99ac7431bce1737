WITH years AS (
    SELECT year, sum(o.revenue) AS revenue, nullif(count(order_id), 0)::DOUBLE AS orders,
           sum(o.revenue) / count(order_id) AS order_value, avg(score) AS review_score,
           nullif(count(*) FILTER (extreme_delivery_delay_flag), 0)
               / nullif(count(*) FILTER (is_delivered), 0) AS delay_rate
    FROM calendar_months LEFT JOIN wide_orders o USING (year, month)
    GROUP BY year
)
SELECT year, kpi, value,
       lag(value) OVER (PARTITION BY kpi ORDER BY year) AS last_year,
       list_sum([value, -last_year]) / if(kpi IN ('review_score', 'delay_rate'), 1, nullif(last_year, 0)) AS delta,
       if(delta * if(kpi = 'delay_rate', -1, 1) < 0, '#FF5C5C', '#00D9A3') AS color
FROM years UNPIVOT INCLUDE NULLS (value FOR kpi IN (revenue, orders, order_value, review_score, delay_rate))
