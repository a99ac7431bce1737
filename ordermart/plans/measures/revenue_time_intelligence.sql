WITH months AS (
    SELECT m.year, m.month,
           sum(revenue) FILTER (o.year = m.year AND o.month = m.month) AS total_revenue,
           sum(revenue) FILTER (o.year = m.year) AS revenue_ytd,
           sum(revenue) FILTER (o.year < m.year AND o.month = m.month) AS revenue_py,
           sum(revenue) FILTER (o.year < m.year) AS revenue_ytd_py
    FROM calendar_months m
    LEFT JOIN wide_orders o ON o.year BETWEEN m.year - 1 AND m.year AND o.month <= m.month
    GROUP BY m.year, m.month
)
SELECT *,
       coalesce(total_revenue, 0) / nullif(revenue_py, 0) - 1 AS revenue_yoy_pct,
       coalesce(revenue_ytd, 0) / nullif(revenue_ytd_py, 0) - 1 AS revenue_ytd_yoy_pct,
       if(revenue_yoy_pct < 0, '#FF5C5C', '#00D9A3') AS revenue_yoy_color
FROM months
