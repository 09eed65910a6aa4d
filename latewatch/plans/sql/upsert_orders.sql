-- The orders after all updates.
SELECT *, NULL::BIGINT AS last_update_id FROM raw_orders ANTI JOIN order_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, received_at), update_id AS last_update_id FROM ${winning_updates}
