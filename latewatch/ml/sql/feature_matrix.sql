-- Every complete row, encoded with what was learned from the training rows.
WITH inputs AS (
    SELECT row_id, feature, (number - centre) / scale AS z, position
    FROM ${export_cells}
    JOIN ${feature_encoder_fit} ON column_name = feature AND text IS NOT DISTINCT FROM level
    WHERE row_id IN (SELECT row_id FROM ${complete_exports})
)
SELECT
    row_id,
    max(z) FILTER (feature = 'estimated_delivery_days') AS z_estimated_delivery_days,
    max(z) FILTER (feature = 'order_total_value') AS z_order_total_value,
    max(z) FILTER (feature = 'avg_freight_value') AS z_avg_freight_value,
    max(z) FILTER (feature = 'n_items') AS z_n_items,
    max(z) FILTER (feature = 'payment_installments') AS z_payment_installments,
    max(z) FILTER (feature = 'purchase_month') AS z_purchase_month,
    max(z) FILTER (feature = 'purchase_day_of_week') AS z_purchase_day_of_week,
    max(position) FILTER (feature = 'customer_state') AS at_customer_state,
    max(position) FILTER (feature = 'primary_seller_state') AS at_primary_seller_state,
    max(position) FILTER (feature = 'primary_product_category') AS at_primary_product_category,
    max(position) FILTER (feature = 'payment_type') AS at_payment_type
FROM inputs
GROUP BY row_id
