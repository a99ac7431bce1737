WITH quarters AS (
    SELECT year, (month + 2) // 3 AS quarter, sum(revenue) / count(order_id) AS average_order_value
    FROM calendar_months LEFT JOIN wide_orders USING (year, month)
    GROUP BY ALL
)
SELECT *,
       lag(average_order_value) OVER (PARTITION BY quarter ORDER BY year) AS average_order_value_py,
       coalesce(average_order_value, 0) / nullif(average_order_value_py, 0) - 1 AS average_order_value_yoy_pct,
       if(average_order_value_yoy_pct < 0, '#FF5C5C', '#00D9A3') AS aov_yoy_color
FROM quarters
