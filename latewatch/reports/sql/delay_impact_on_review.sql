-- Review scores per delay bucket. Each figure is scaled before its one division, so that halves are exact.
SELECT
    list_position(['entregue_adiantado', 'no_prazo', 'atraso_leve', 'atraso_grave'], delay_bucket) AS position,
    delay_bucket,
    count(*) AS total_orders,
    round(100 * sum(review_score) / count(review_score)) / 100 AS avg_review_score,
    round(
        sum(epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
        / (864e7 * count(delay_days))
    ) / 10 AS avg_delay_days,
    round(1000 * count(*) FILTER (review_score <= 2) / count(*)) / 10 AS pct_bad_reviews,
    round(1000 * count(*) FILTER (review_score = 5) / count(*)) / 10 AS pct_five_star
FROM ${fct_delivery_performance}
GROUP BY delay_bucket
