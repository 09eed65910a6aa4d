-- The complete feature rows. Rounding to seven places first restores the halves that doubles blur.
SELECT * EXCLUDE order_id REPLACE (
    (round_even(round(100 * estimated_delivery_days, 7), 0) / 100)::DECIMAL(18, 2) AS estimated_delivery_days,
    (round_even(round(100 * avg_freight_value, 7), 0) / 100)::DECIMAL(18, 2) AS avg_freight_value
)
FROM ${trainable_rows}
