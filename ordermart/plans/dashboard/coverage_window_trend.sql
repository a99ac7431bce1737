WITH months AS (
    SELECT year, month,
           (SELECT sum(revenue) FROM wide_orders o WHERE o.year = m.year AND o.month = m.month) AS total_revenue,
           (SELECT sum(revenue) FROM wide_orders o WHERE o.year = m.year AND o.month <= m.month) AS revenue_ytd,
           (SELECT sum(revenue) FROM wide_orders o WHERE o.year = m.year - 1 AND o.month = m.month) AS revenue_py
    FROM calendar_months m
    WHERE make_date(year, month, 1) BETWEEN DATE '2016-09-01' AND DATE '2018-08-01'
)
SELECT *, coalesce(total_revenue, 0) / nullif(revenue_py, 0) - 1 AS revenue_yoy_pct FROM months
