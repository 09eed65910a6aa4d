-- The rows of the delivery mart that have all eleven features.
SELECT *
FROM (
    SELECT
        order_id, estimated_delivery_days, order_total_value, avg_freight_value, n_items, payment_installments,
        purchase_month, purchase_day_of_week, customer_state, primary_seller_state, primary_product_category,
        payment_type, is_delayed
    FROM ${fct_delivery_performance}
)
WHERE COLUMNS(*) IS NOT NULL
