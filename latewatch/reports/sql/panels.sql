-- The dashboard's panels. The including statement names the rows to show as deliveries and sellers.
SELECT
    'kpi' AS panel,
    unnest([1, 2, 3, 4, 5]) AS position,
    unnest(['n_rows', 'late_rate', 'mean_review', 'review_late', 'review_on_time']) AS label,
    unnest([
        count(*),
        avg(is_delayed),
        avg(review_score),
        avg(review_score) FILTER (is_delayed = 1),
        avg(review_score) FILTER (is_delayed = 0)
    ]) AS value
FROM deliveries
UNION ALL
SELECT 'bucket', position, label, (SELECT avg(review_score) FROM deliveries WHERE delay_bucket = label)
FROM (
    VALUES (1, 'entregue_adiantado'), (2, 'no_prazo'), (3, 'atraso_leve'), (4, 'atraso_grave')
) AS buckets (position, label)
UNION ALL
SELECT
    'state',
    row_number() OVER (ORDER BY avg(is_delayed) DESC, customer_state)::INTEGER,
    customer_state,
    avg(is_delayed)
FROM deliveries
WHERE customer_state IS NOT NULL
GROUP BY customer_state
HAVING count(*) >= 20
UNION ALL
SELECT
    'seller',
    row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id NULLS LAST)::INTEGER AS position,
    seller_id,
    total_revenue::DOUBLE
FROM sellers
QUALIFY position <= 10
