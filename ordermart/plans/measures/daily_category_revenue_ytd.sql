WITH sales AS (
    SELECT [product_category_english] AS category, order_date_key AS date_key, sum(item_total) AS revenue
    FROM wide_lines WHERE year IS NOT NULL GROUP BY ALL
),
every_day AS (
    SELECT category, unnest((SELECT list(date_key) FROM calendar_days)) AS date_key
    FROM (SELECT DISTINCT category FROM sales)
),
running AS (
    SELECT *, sum(revenue) OVER (PARTITION BY category, year(date_key) ORDER BY date_key) AS revenue_ytd
    FROM every_day LEFT JOIN sales USING (category, date_key)
)
SELECT category[1] AS product_category_english, date_key, revenue AS total_revenue, revenue_ytd,
       lag(revenue) OVER same_day AS revenue_py, lag(revenue_ytd) OVER same_day AS revenue_ytd_py
FROM running
WINDOW same_day AS (PARTITION BY category, month(date_key), day(date_key) ORDER BY date_key)
