WITH states AS (
    SELECT order_id, order_status, update_id, exported_at,
           [customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date] AS details
    FROM (FROM raw_orders UNION ALL BY NAME FROM raw_order_updates)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, exported_at ORDER BY update_id DESC) = 1
),
compared AS (
    SELECT *, lag(details) OVER (PARTITION BY order_id ORDER BY exported_at NULLS FIRST) AS previous FROM states
),
openings AS (
    SELECT *, list_filter(
        ['customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
         'order_delivered_customer_date', 'order_estimated_delivery_date'],
        lambda name, i: details[i] IS DISTINCT FROM previous[i]) AS changed
    FROM compared
    WHERE details IS DISTINCT FROM previous
)
SELECT order_id, (row_number() OVER in_time)::INT AS version, order_status, update_id, exported_at AS valid_from,
       lead(exported_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current,
       if(previous IS NULL, NULL, array_to_string(changed, ',')) AS changed_columns
FROM openings
WINDOW in_time AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)
