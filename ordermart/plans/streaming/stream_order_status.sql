SELECT order_id, order_status, update_id, min(exported_at) OVER same_order AS first_exported_at,
       exported_at AS last_exported_at, count(*) OVER same_order AS update_count
FROM typed_updates
WHERE order_id IS NOT NULL
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1
