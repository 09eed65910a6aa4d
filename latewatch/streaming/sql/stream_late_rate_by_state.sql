-- The late rate of the changed orders per customer state, once every update has arrived.
WITH raw_orders AS ${winning_updates},
states AS (SELECT customer_id, min(customer_state) AS customer_state FROM ${stg_customers} GROUP BY ALL)
SELECT customer_state, count(*) AS n_delivered, sum(is_delayed)::BIGINT AS n_late, n_late / n_delivered AS late_rate
FROM ${int_orders_with_delivery_delay}
LEFT JOIN states USING (customer_id)
GROUP BY customer_state
