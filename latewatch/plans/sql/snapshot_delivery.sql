-- Delivered orders, once per review and customer row, with the state as stored.
SELECT
    order_id,
    customer_state,
    (
        round_even((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 864e6, 0) / 100
    )::DECIMAL(18, 2) AS delay_days,
    is_delayed,
    delay_bucket,
    review_score
FROM ${int_order_reviews_joined}
LEFT JOIN raw_customers USING (customer_id)
