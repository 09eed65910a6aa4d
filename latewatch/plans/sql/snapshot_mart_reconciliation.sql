-- The facts that the delivery snapshot and the delivery mart hold a different number of times.
SELECT
    order_id,
    customer_state,
    delay_bucket,
    review_score,
    count(*) FILTER (side = 'snapshot') AS n_snapshot,
    count(*) FILTER (side = 'mart') AS n_mart,
    CASE WHEN n_mart = 0 THEN 'only_snapshot' WHEN n_snapshot = 0 THEN 'only_mart' ELSE 'count' END AS difference
FROM (
    SELECT 'snapshot' AS side, order_id, customer_state, delay_bucket, review_score FROM ${snapshot_delivery}
    UNION ALL
    SELECT 'mart', order_id, customer_state, delay_bucket, review_score FROM ${fct_delivery_performance}
)
GROUP BY order_id, customer_state, delay_bucket, review_score
HAVING n_snapshot <> n_mart
