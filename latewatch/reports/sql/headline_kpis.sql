-- The headline figures of the delivery mart.
SELECT
    count(*) AS n_rows,
    count(DISTINCT order_id) AS n_orders,
    avg(is_delayed) AS late_rate,
    avg(review_score) AS mean_review,
    avg(review_score) FILTER (is_delayed = 1) AS review_late,
    avg(review_score) FILTER (is_delayed = 0) AS review_on_time,
    review_late - review_on_time AS review_delta,
    coalesce(late_rate > 0.15, false) AS high_late_rate
FROM ${fct_delivery_performance}
