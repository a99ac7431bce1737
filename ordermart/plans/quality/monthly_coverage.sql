SELECT date_trunc('month', order_date_key)::DATE AS purchase_month,
       count(*) AS total_orders,
       count(DISTINCT order_date_key) AS days_with_orders,
       count(*) < 0.1 * median(count(*)) OVER () AS is_thin
FROM wide_orders
WHERE order_date_key IS NOT NULL
GROUP BY purchase_month
ORDER BY purchase_month
