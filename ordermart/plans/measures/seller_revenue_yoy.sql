WITH sales AS (SELECT known_seller_id, year, month, sum(item_total) AS revenue FROM wide_lines GROUP BY ALL),
months AS (
    SELECT known_seller_id AS seller_id, m.year, m.month,
           sum(revenue) FILTER (s.year = m.year AND s.month = m.month) AS total_revenue,
           sum(revenue) FILTER (s.year = m.year) AS revenue_ytd,
           sum(revenue) FILTER (s.year < m.year AND s.month = m.month) AS revenue_py
    FROM calendar_months m JOIN sales s ON s.year BETWEEN m.year - 1 AND m.year AND s.month <= m.month
    GROUP BY known_seller_id, m.year, m.month
)
SELECT *, round(coalesce(total_revenue, 0), 2) / nullif(round(revenue_py, 2), 0) - 1 AS revenue_yoy_pct
FROM months
WHERE coalesce(revenue_ytd, revenue_py) IS NOT NULL
