-- Payments with a cleaned type.
SELECT
    order_id,
    lower(trim(payment_type, ' ')) AS payment_type,
    payment_installments,
    payment_value::DECIMAL(18, 2) AS payment_value
FROM raw_order_payments
