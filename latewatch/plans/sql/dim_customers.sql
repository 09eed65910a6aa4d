-- The customer dimension.
SELECT customer_id, customer_unique_id, customer_city, customer_state
FROM ${stg_customers}
