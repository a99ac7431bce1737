WITH months AS (
    SELECT m.year, m.month,
           nullif(count(*) FILTER (o.year = m.year AND o.month = m.month), 0) AS total_orders,
           nullif(count(*) FILTER (o.year = m.year), 0) AS orders_ytd,
           nullif(count(*) FILTER (o.year < m.year AND o.month = m.month), 0) AS orders_py
    FROM calendar_months m
    LEFT JOIN wide_orders o ON o.year BETWEEN m.year - 1 AND m.year AND o.month <= m.month
    GROUP BY m.year, m.month
)
SELECT *,
       coalesce(total_orders, 0) / orders_py - 1 AS orders_yoy_pct,
       if(orders_yoy_pct < 0, '#FF5C5C', '#00D9A3') AS orders_yoy_color
FROM months
