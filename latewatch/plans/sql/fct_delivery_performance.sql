-- Delivered orders, once per review, payment and customer row. Only the review is required.
SELECT
    order_id, customer_id, customer_state, customer_city,
    order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
    delay_days, is_delayed, delay_bucket, total_delivery_days, estimated_delivery_days,
    purchase_month, purchase_day_of_week, review_score,
    baskets.* EXCLUDE order_id,
    payments.* EXCLUDE order_id
FROM ${int_order_reviews_joined}
LEFT JOIN ${order_item_summary} AS baskets USING (order_id)
LEFT JOIN ${stg_order_payments} AS payments USING (order_id)
LEFT JOIN ${stg_customers} USING (customer_id)
