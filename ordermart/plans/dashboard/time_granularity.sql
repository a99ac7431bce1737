WITH periods AS (
    SELECT 'month' AS grain, year, month AS period, strftime(order_date_key, '%b') AS period_label, revenue
    FROM wide_orders
    UNION ALL
    SELECT 'quarter', year, quarter(order_date_key)::INT, 'Q' || quarter(order_date_key), revenue FROM wide_orders
)
SELECT grain, year, period, period_label, sum(revenue) AS total_revenue, count(*) AS total_orders,
       sum(revenue) / count(*) AS average_order_value
FROM periods
WHERE year IS NOT NULL
GROUP BY ALL
