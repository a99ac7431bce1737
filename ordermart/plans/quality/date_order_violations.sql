SELECT count(*) FILTER (order_purchase_timestamp > order_delivered_customer_date) AS delivered_before_purchase,
       count(*) FILTER (order_approved_at > order_delivered_carrier_date) AS shipped_before_approval
FROM typed_orders
