-- The state of each changed order once every update has arrived.
WITH raw_orders AS ${winning_updates}
SELECT
    order_id,
    update_id AS last_update_id,
    changed_at,
    (SELECT count(DISTINCT update_id) FROM order_updates WHERE order_id = raw_orders.order_id) AS n_updates,
    lower(trim(order_status, ' ')) AS order_status,
    delay_days,
    delay_bucket
FROM raw_orders
LEFT JOIN ${int_orders_with_delivery_delay} USING (order_id)
