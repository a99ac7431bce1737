-- A line whose product is unknown has no category at all, not even 'unknown'.
SELECT product_category_english, count(*) AS order_count, sum(revenue) AS total_revenue
FROM (SELECT product_category_english, order_id, sum(item_total) AS revenue FROM wide_lines GROUP BY ALL)
WHERE product_category_english IS NOT NULL
GROUP BY ALL
ORDER BY round(total_revenue, 6) DESC NULLS LAST, product_category_english
