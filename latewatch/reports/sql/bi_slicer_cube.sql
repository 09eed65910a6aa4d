-- The BI measures for every subset of the three slicers.
SELECT
    grouping(customer_state, delay_bucket, primary_product_category)::INTEGER AS rolled_up,
    customer_state,
    delay_bucket,
    primary_product_category,
    count(*) AS n_rows,
    avg(is_delayed) AS late_rate,
    avg(review_score) AS mean_review,
    avg(review_score) FILTER (is_delayed = 0) - avg(review_score) FILTER (is_delayed = 1) AS review_impact
FROM ${fct_delivery_performance}
GROUP BY CUBE (customer_state, delay_bucket, primary_product_category)
HAVING count(*) > 0
