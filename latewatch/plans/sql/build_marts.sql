-- The size of every model.
SELECT model, layer, layer = 'marts' AS is_table, n_rows
FROM (
    SELECT 'stg_customers' AS model, 'staging' AS layer, count(*) AS n_rows FROM raw_customers
    UNION ALL SELECT 'stg_sellers', 'staging', count(*) FROM raw_sellers
    UNION ALL SELECT 'stg_products', 'staging', count(*) FROM raw_products
    UNION ALL SELECT 'stg_orders', 'staging', count(*) FROM raw_orders
    UNION ALL SELECT 'stg_order_items', 'staging', count(*) FROM raw_order_items
    UNION ALL SELECT 'stg_order_payments', 'staging', count(*) FROM raw_order_payments
    UNION ALL SELECT 'stg_order_reviews', 'staging', count(*) FROM raw_order_reviews
    UNION ALL SELECT 'int_orders_with_delivery_delay', 'intermediate', count(*) FROM ${int_orders_with_delivery_delay}
    UNION ALL SELECT 'int_order_reviews_joined', 'intermediate', count(*) FROM ${int_order_reviews_joined}
    UNION ALL SELECT 'int_order_items_enriched', 'intermediate', count(*) FROM ${int_order_items_enriched}
    UNION ALL SELECT 'dim_customers', 'marts', count(*) FROM ${dim_customers}
    UNION ALL SELECT 'dim_sellers', 'marts', count(*) FROM ${dim_sellers}
    UNION ALL SELECT 'fct_order_items', 'marts', count(*) FROM ${fct_order_items}
    UNION ALL SELECT 'fct_delivery_performance', 'marts', count(*) FROM ${fct_delivery_performance}
    UNION ALL SELECT 'fct_seller_performance', 'marts', count(*) FROM ${fct_seller_performance}
)
