-- Box-plot statistics of the review scores in each delay bucket.
WITH scores AS (
    SELECT
        delay_bucket,
        review_score::DOUBLE AS score,
        quantile_cont(score, [0.25, 0.5, 0.75]) OVER (PARTITION BY delay_bucket) AS q,
        score BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_inside
    FROM ${fct_delivery_performance}
    WHERE review_score IS NOT NULL
)
SELECT
    delay_bucket,
    count(*) AS n,
    q[1] AS q1,
    q[2] AS median,
    q[3] AS q3,
    min(score) FILTER (is_inside) AS whisker_low,
    max(score) FILTER (is_inside) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS n_outliers
FROM scores
GROUP BY ALL
