-- How many rows of each raw table are kept, and how many go for each reason.
WITH customers AS (
    SELECT
        customer_id,
        CASE
            WHEN customer_id IS NULL OR customer_state IS NULL THEN 'not_null'
            WHEN NOT list_contains(
                string_split('SP RJ MG RS PR SC BA GO PE CE PA MA ES DF AM MT MS PB RN AL AC AP PI RO RR SE TO', ' '),
                customer_state
            ) THEN 'accepted_values'
            WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'unique'
            ELSE 'kept'
        END AS outcome
    FROM ${stg_customers}
),
sellers AS (
    SELECT
        seller_id,
        if(seller_id IS NULL, 'not_null', if(count(*) OVER (PARTITION BY seller_id) > 1, 'unique', 'kept')) AS outcome
    FROM raw_sellers
),
products AS (
    SELECT
        if(product_id IS NULL, 'not_null', if(count(*) OVER (PARTITION BY product_id) > 1, 'unique', 'kept')) AS outcome
    FROM raw_products
),
reviews AS (
    SELECT
        order_id,
        if(review_score IS NULL, 'not_null', if(review_score BETWEEN 1 AND 5, 'kept', 'accepted_values')) AS outcome
    FROM raw_order_reviews
),
judged_orders AS (
    SELECT
        order_id,
        CASE
            WHEN order_id IS NULL OR customer_id IS NULL THEN 'not_null'
            WHEN order_status NOT IN (
                'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable'
            ) THEN 'accepted_values'
            WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'unique'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE outcome = 'kept') THEN 'relationships'
            WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                AND n_reviews * coalesce(n_payments, 1) > 1 THEN 'fanout'
            ELSE 'kept'
        END AS verdict
    FROM ${stg_orders}
    LEFT JOIN (SELECT order_id, count(*) AS n_reviews FROM reviews WHERE outcome = 'kept' GROUP BY 1) USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS n_payments FROM raw_order_payments GROUP BY 1) USING (order_id)
),
kept_orders AS (SELECT order_id FROM judged_orders WHERE verdict = 'kept'),
items AS (
    SELECT
        CASE
            WHEN order_id IS NULL OR price IS NULL THEN 'not_null'
            WHEN order_id IN (FROM kept_orders)
                AND seller_id IN (SELECT seller_id FROM sellers WHERE outcome = 'kept') THEN 'kept'
            ELSE 'relationships'
        END AS verdict
    FROM raw_order_items
),
payments AS (
    SELECT if(order_id IS NULL, 'not_null', if(order_id IN (FROM kept_orders), 'kept', 'relationships')) AS verdict
    FROM raw_order_payments
)
SELECT source, outcome, count(*) AS n_rows
FROM (
    SELECT 'raw_customers' AS source, outcome FROM customers
    UNION ALL SELECT 'raw_sellers', outcome FROM sellers
    UNION ALL SELECT 'raw_products', outcome FROM products
    UNION ALL SELECT 'raw_order_reviews', outcome FROM reviews
    UNION ALL SELECT 'raw_orders', verdict FROM judged_orders
    UNION ALL SELECT 'raw_order_items', verdict FROM items
    UNION ALL SELECT 'raw_order_payments', verdict FROM payments
)
GROUP BY source, outcome
