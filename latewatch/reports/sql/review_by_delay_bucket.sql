-- The mean review of all four delay buckets.
SELECT *
FROM (
    VALUES (1, 'entregue_adiantado'), (2, 'no_prazo'), (3, 'atraso_leve'), (4, 'atraso_grave')
) AS buckets (position, delay_bucket)
LEFT JOIN (
    SELECT delay_bucket, count(review_score) AS n_scores, avg(review_score) AS mean_review
    FROM ${fct_delivery_performance}
    GROUP BY ALL
) USING (delay_bucket)
