-- How much of each column of the delivery mart is missing, with types as Spark names them.
WITH counts AS (
    SELECT * FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ${fct_delivery_performance})
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
),
declared (position, column_name, data_type) AS (
    VALUES
        (1, 'order_id', 'string'), (2, 'customer_id', 'string'),
        (3, 'customer_state', 'string'), (4, 'customer_city', 'string'),
        (5, 'order_purchase_timestamp', 'timestamp_ntz'), (6, 'order_delivered_customer_date', 'timestamp_ntz'),
        (7, 'order_estimated_delivery_date', 'timestamp_ntz'),
        (8, 'delay_days', 'double'), (9, 'is_delayed', 'int'), (10, 'delay_bucket', 'string'),
        (11, 'total_delivery_days', 'double'), (12, 'estimated_delivery_days', 'double'),
        (13, 'purchase_month', 'int'), (14, 'purchase_day_of_week', 'int'), (15, 'review_score', 'int'),
        (16, 'n_items', 'bigint'), (17, 'order_total_value', 'decimal(28,2)'), (18, 'avg_freight_value', 'double'),
        (19, 'primary_seller_state', 'string'), (20, 'primary_product_category', 'string'),
        (21, 'payment_type', 'string'), (22, 'payment_installments', 'int'), (23, 'payment_value', 'decimal(18,2)')
)
SELECT
    declared.*,
    n_rows,
    n_present,
    n_rows - n_present AS n_missing,
    round_even(10000 * n_missing / nullif(n_rows, 0), 0) / 100 AS missing_pct,
    if(n_missing > 0, row_number() OVER (ORDER BY n_present, position), NULL)::INTEGER AS missing_rank
FROM declared
JOIN counts USING (column_name)
