-- Each changed order's winning update: the one changed last, then the one with the greatest id.
SELECT *
FROM order_updates
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
