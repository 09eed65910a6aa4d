-- Products with a cleaned category. Sizes are rounded as printed, so 1.005 gives 1.01.
SELECT
    product_id,
    lower(trim(product_category_name, ' ')) AS product_category_name,
    TRY_CAST(product_weight_g::VARCHAR AS DECIMAL(18, 2)) AS product_weight_g,
    TRY_CAST(product_length_cm::VARCHAR AS DECIMAL(18, 2)) AS product_length_cm,
    TRY_CAST(product_height_cm::VARCHAR AS DECIMAL(18, 2)) AS product_height_cm,
    TRY_CAST(product_width_cm::VARCHAR AS DECIMAL(18, 2)) AS product_width_cm
FROM raw_products
