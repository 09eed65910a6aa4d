-- Every pair of a delivered order and one of its reviews.
SELECT * EXCLUDE review_id
FROM ${int_orders_with_delivery_delay}
JOIN ${stg_order_reviews} USING (order_id)
