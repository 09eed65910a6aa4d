-- Per declared check, every value of its column with its number of rows, and whether it breaks the check.
-- A check on an empty model has a single row with null n_rows.
WITH customers AS ${stg_customers},
orders AS ${stg_orders},
items AS ${stg_order_items},
deliveries AS ${fct_delivery_performance},
counts AS (
    SELECT *, count(*) AS n_rows
    FROM (
        SELECT 'stg_customers' AS model, 'customer_id' AS column_name, customer_id AS value FROM customers
        UNION ALL SELECT 'stg_customers', 'customer_state', customer_state FROM customers
        UNION ALL SELECT 'stg_sellers', 'seller_id', seller_id FROM ${stg_sellers}
        UNION ALL SELECT 'stg_products', 'product_id', product_id FROM ${stg_products}
        UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM orders
        UNION ALL SELECT 'stg_orders', 'customer_id', customer_id FROM orders
        UNION ALL SELECT 'stg_orders', 'order_status', order_status FROM orders
        UNION ALL SELECT 'stg_order_items', 'order_id', order_id FROM items
        UNION ALL SELECT 'stg_order_items', 'price', price::VARCHAR FROM items
        UNION ALL SELECT 'stg_order_payments', 'order_id', order_id FROM ${stg_order_payments}
        UNION ALL SELECT 'stg_order_reviews', 'review_score', review_score::VARCHAR FROM ${stg_order_reviews}
        UNION ALL SELECT 'dim_customers', 'customer_id', customer_id FROM ${dim_customers}
        UNION ALL SELECT 'dim_sellers', 'seller_id', seller_id FROM ${dim_sellers}
        UNION ALL SELECT 'fct_delivery_performance', 'order_id', order_id FROM deliveries
        UNION ALL SELECT 'fct_delivery_performance', 'customer_id', customer_id FROM deliveries
        UNION ALL SELECT 'fct_delivery_performance', 'is_delayed', is_delayed::VARCHAR FROM deliveries
        UNION ALL SELECT 'fct_delivery_performance', 'review_score', review_score::VARCHAR FROM deliveries
        UNION ALL SELECT 'fct_seller_performance', 'seller_id', seller_id FROM ${fct_seller_performance}
    )
    GROUP BY ALL
),
primary_keys (model, column_name) AS (
    VALUES
        ('stg_customers', 'customer_id'), ('dim_customers', 'customer_id'),
        ('stg_sellers', 'seller_id'), ('dim_sellers', 'seller_id'), ('fct_seller_performance', 'seller_id'),
        ('stg_products', 'product_id'),
        ('stg_orders', 'order_id'), ('fct_delivery_performance', 'order_id')
),
required (model, column_name) AS (
    VALUES
        ('stg_customers', 'customer_state'), ('stg_orders', 'customer_id'),
        ('stg_order_items', 'order_id'), ('stg_order_items', 'price'),
        ('stg_order_payments', 'order_id'), ('stg_order_reviews', 'review_score')
),
listed (model, column_name, accepted) AS (
    VALUES
        ('stg_customers', 'customer_state',
            'SP RJ MG RS PR SC BA GO PE CE PA MA ES DF AM MT MS PB RN AL AC AP PI RO RR SE TO'),
        ('stg_orders', 'order_status', 'created approved invoiced processing shipped delivered canceled unavailable'),
        ('stg_order_reviews', 'review_score', '1 2 3 4 5'),
        ('fct_delivery_performance', 'review_score', '1 2 3 4 5'),
        ('fct_delivery_performance', 'is_delayed', '0 1')
),
related (model, column_name, parent) AS (
    VALUES
        ('stg_orders', 'customer_id', 'stg_customers'),
        ('stg_order_items', 'order_id', 'stg_orders'),
        ('stg_order_payments', 'order_id', 'stg_orders'),
        ('fct_delivery_performance', 'customer_id', 'dim_customers'),
        ('fct_seller_performance', 'seller_id', 'dim_sellers')
),
checks AS (
    SELECT *, unnest(['unique', 'not_null']) AS check_name FROM primary_keys
    UNION ALL BY NAME SELECT *, 'not_null' AS check_name FROM required
    UNION ALL BY NAME SELECT *, 'accepted_values' AS check_name FROM listed
    UNION ALL BY NAME SELECT *, 'relationships' AS check_name FROM related
)
SELECT
    checks.model,
    checks.column_name,
    check_name,
    own.value,
    own.n_rows,
    own.n_rows IS NOT NULL AND CASE check_name
        WHEN 'not_null' THEN own.value IS NULL
        WHEN 'unique' THEN own.value IS NOT NULL AND own.n_rows > 1
        WHEN 'accepted_values' THEN own.value IS NOT NULL AND NOT list_contains(split(accepted, ' '), own.value)
        WHEN 'relationships' THEN own.value IS NOT NULL AND parents.value IS NULL
    END AS is_broken
FROM checks
LEFT JOIN counts AS own ON own.model = checks.model AND own.column_name = checks.column_name
LEFT JOIN counts AS parents
    ON parents.model = checks.parent AND parents.column_name = checks.column_name AND parents.value = own.value
