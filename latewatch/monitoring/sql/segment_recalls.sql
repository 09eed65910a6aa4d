-- Recall and precision per logged model and value of a categorical feature, for values with at least 30 rows.
WITH segments AS (
    SELECT
        model_name,
        segment,
        value,
        count(*) AS n_rows,
        count(*) FILTER (is_late) AS n_late,
        count(*) FILTER (is_late AND is_warned) AS n_found,
        n_found / greatest(n_late, 1) AS recall,
        n_found / greatest(count(*) FILTER (is_warned), 1) AS precision
    FROM ${scored_rows}
    UNPIVOT (value FOR segment IN (customer_state, primary_seller_state, primary_product_category, payment_type))
    GROUP BY model_name, segment, value
    HAVING count(*) >= 30
)
SELECT
    segments.* EXCLUDE n_found,
    overall.recall AS global_recall,
    overall.precision AS global_precision,
    overall.f1 AS global_f1,
    10 * n_found * (tp + fn) < 7 * tp * greatest(n_late, 1) AS flagged
FROM segments
JOIN ${model_metrics} AS overall USING (model_name)
