SELECT update_id, order_id,
       CASE WHEN order_id IS NULL THEN 'null_key'
            WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'existing_key'
            WHEN row_number() OVER (PARTITION BY order_id ORDER BY exported_at, update_id) > 1 THEN 'repeated_key'
            ELSE 'appended'
       END AS outcome
FROM typed_updates
