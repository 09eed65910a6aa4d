-- Per converted column, the values in the raw table and how many of them staging loses.
SELECT model, column_name, n_values, n_values - n_converted AS n_unconverted
FROM (
    VALUES
        ('stg_customers', 'customer_zip_code_prefix',
            (SELECT count(customer_zip_code_prefix) FROM raw_customers),
            (SELECT count(customer_zip_code_prefix) FROM ${stg_customers})),
        ('stg_sellers', 'seller_zip_code_prefix',
            (SELECT count(seller_zip_code_prefix) FROM raw_sellers),
            (SELECT count(seller_zip_code_prefix) FROM ${stg_sellers})),
        ('stg_products', 'product_weight_g',
            (SELECT count(product_weight_g) FROM raw_products),
            (SELECT count(product_weight_g) FROM ${stg_products})),
        ('stg_products', 'product_length_cm',
            (SELECT count(product_length_cm) FROM raw_products),
            (SELECT count(product_length_cm) FROM ${stg_products})),
        ('stg_products', 'product_height_cm',
            (SELECT count(product_height_cm) FROM raw_products),
            (SELECT count(product_height_cm) FROM ${stg_products})),
        ('stg_products', 'product_width_cm',
            (SELECT count(product_width_cm) FROM raw_products),
            (SELECT count(product_width_cm) FROM ${stg_products})),
        ('stg_orders', 'order_approved_at',
            (SELECT count(order_approved_at) FROM raw_orders),
            (SELECT count(order_approved_at) FROM ${stg_orders})),
        ('stg_order_items', 'price',
            (SELECT count(price) FROM raw_order_items),
            (SELECT count(price) FROM ${stg_order_items})),
        ('stg_order_items', 'freight_value',
            (SELECT count(freight_value) FROM raw_order_items),
            (SELECT count(freight_value) FROM ${stg_order_items})),
        ('stg_order_payments', 'payment_value',
            (SELECT count(payment_value) FROM raw_order_payments),
            (SELECT count(payment_value) FROM ${stg_order_payments}))
) AS counts (model, column_name, n_values, n_converted)
