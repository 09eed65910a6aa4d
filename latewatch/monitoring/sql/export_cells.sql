-- One row per exported row and column. The value is in number or in text; both are null where it is missing.
-- A made-up row of nulls keeps every column in sight when nothing has been exported.
SELECT * REPLACE (if(isfinite(number), number, NULL) AS number)
FROM (
    SELECT
        row_id,
        dataset,
        export_date,
        customer_state,
        unnest(range(12)) AS column_no,
        unnest([
            'estimated_delivery_days', 'order_total_value', 'avg_freight_value', 'n_items', 'payment_installments',
            'purchase_month', 'purchase_day_of_week', 'is_delayed',
            'customer_state', 'primary_seller_state', 'primary_product_category', 'payment_type'
        ]) AS column_name,
        unnest([
            estimated_delivery_days, order_total_value, avg_freight_value, n_items, payment_installments,
            purchase_month, purchase_day_of_week, is_delayed
        ]) AS number,
        unnest(
            list_resize([]::VARCHAR[], 8)
            || [customer_state, primary_seller_state, primary_product_category, payment_type]
        ) AS text
    FROM (SELECT * FROM feature_exports UNION ALL BY NAME SELECT NULL::BIGINT AS row_id)
)
