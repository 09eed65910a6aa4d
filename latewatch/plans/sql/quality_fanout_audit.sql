-- The orders that the delivery mart repeats, with the counts that explain it.
WITH delivered AS ${int_orders_with_delivery_delay},
repeated AS (
    SELECT order_id, count(*) AS n_mart_rows, max(order_total_value) AS order_total_value
    FROM ${fct_delivery_performance}
    GROUP BY order_id
    HAVING count(*) > 1
)
SELECT
    order_id,
    n_mart_rows,
    (SELECT count(*) FROM delivered WHERE order_id = repeated.order_id) AS n_order_rows,
    (
        SELECT count(*) FROM delivered LEFT JOIN raw_customers USING (customer_id) WHERE order_id = repeated.order_id
    ) AS n_customer_rows,
    (SELECT count(*) FROM raw_order_reviews WHERE order_id = repeated.order_id) AS n_reviews,
    (SELECT count(*) FROM raw_order_payments WHERE order_id = repeated.order_id) AS n_payments,
    (order_total_value * (n_mart_rows - 1))::DECIMAL(28, 2) AS excess_value
FROM repeated
