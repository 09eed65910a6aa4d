-- The reviews per delay bucket of the delivery snapshot, and the sizes of all three snapshots.
WITH deliveries AS ${snapshot_delivery}
SELECT
    delay_bucket,
    count(*) AS n_rows,
    round_even(1000 * sum(review_score) / count(review_score), 0) / 1000 AS mean_review,
    round_even(1000 * count(*) FILTER (review_score <= 2) / count(*), 0) / 1000 AS bad_share,
    (SELECT count(DISTINCT order_id) FROM raw_orders) AS n_source_orders,
    (SELECT count(*) FROM deliveries) AS n_delivery_rows,
    (SELECT count(*) FROM ${snapshot_sellers}) AS n_seller_rows,
    (SELECT count(*) FROM ${snapshot_training}) AS n_training_rows,
    (SELECT avg(is_delayed) FROM deliveries) AS late_rate
FROM deliveries
GROUP BY delay_bucket
