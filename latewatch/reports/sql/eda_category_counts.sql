-- The ten commonest product categories, and all payment types.
SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS position,
    value,
    count(*) AS n_rows
FROM (SELECT primary_product_category, payment_type FROM ${fct_delivery_performance})
UNPIVOT (value FOR column_name IN (primary_product_category, payment_type))
GROUP BY column_name, value
QUALIFY column_name = 'payment_type' OR position <= 10
