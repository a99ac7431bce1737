SELECT (SELECT count(*) FROM raw_orders) AS raw_rows,
       count(*) AS clean_rows,
       count(*) - count(DISTINCT o) AS duplicate_rows,
       8 * count(*) - (SELECT count(*) FROM core_cells WHERE table_name = 'raw_orders') AS raw_null_cells,
       8 * count(*) - (SELECT count(*) FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM typed_orders) ON COLUMNS(*)))
           AS clean_null_cells,
       count(*) - count(order_delivered_customer_date - order_purchase_timestamp) AS null_delivery_days,
       4 AS new_columns,
       duplicate_rows = 0 AS passed
FROM typed_orders o
