SELECT *, concat(customer_state, ', Brazil') AS state_location FROM raw_customers
