-- The four stages, with the loaded delivery in the place of the raw tables.
WITH loaded AS MATERIALIZED (SELECT * FROM ${judged_records} WHERE verdict = 'loaded'),
raw_orders AS ${ingest_orders_csv},
raw_order_reviews AS ${ingest_reviews_csv},
raw_customers (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) AS (
    SELECT texts[1], texts[2], texts[3], texts[4], texts[5] FROM loaded WHERE feed = 'customers'
),
raw_sellers (seller_id, seller_name, seller_zip_code_prefix, seller_city, seller_state) AS (
    SELECT texts[1], NULL::VARCHAR, texts[2], texts[3], texts[4] FROM loaded WHERE feed = 'sellers'
),
raw_products (
    product_id, product_category_name, product_weight_g, product_length_cm, product_height_cm, product_width_cm
) AS (
    SELECT texts[1], texts[2], numbers[3]::DOUBLE, numbers[4]::DOUBLE, numbers[5]::DOUBLE, numbers[6]::DOUBLE
    FROM loaded
    WHERE feed = 'products'
),
raw_order_items (order_id, order_item_id, product_id, seller_id, price, freight_value) AS (
    SELECT
        texts[1], TRY_CAST(integers[2] AS BIGINT), texts[3], texts[4],
        TRY_CAST(numbers[5] AS DECIMAL(12, 2)), TRY_CAST(numbers[6] AS DECIMAL(12, 2))
    FROM loaded
    WHERE feed = 'order_items'
),
raw_order_payments (order_id, payment_type, payment_installments, payment_value) AS (
    SELECT texts[1], texts[2], TRY_CAST(integers[3] AS INTEGER), TRY_CAST(numbers[4] AS DECIMAL(12, 2))
    FROM loaded
    WHERE feed = 'order_payments'
),
outcome AS MATERIALIZED (
    SELECT
        (SELECT count(*) FROM ${quality_checks} WHERE NOT passed) AS n_failed,
        count(*) AS n_complete,
        count(DISTINCT is_delayed) = 2 AS can_train
    FROM ${trainable_rows}
)
SELECT 1 AS stage_no, 'ingest' AS stage, 'ok' AS status, count(*) AS n FROM loaded
UNION ALL SELECT 2, 'transform', 'ok', count(*) FROM ${fct_delivery_performance}
UNION ALL SELECT 3, 'test', if(n_failed > 0, 'failed', 'ok'), n_failed FROM outcome
UNION ALL
SELECT
    4,
    'train',
    CASE WHEN n_failed > 0 THEN 'skipped' WHEN can_train THEN 'ok' ELSE 'failed' END AS status,
    if(status = 'ok', n_complete, NULL)
FROM outcome
