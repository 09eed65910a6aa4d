-- Each logged model's confusion counts and rates.
SELECT
    model_name,
    count(*) AS n_rows,
    count(*) FILTER (is_late AND is_warned) AS tp,
    count(*) FILTER (NOT is_late AND is_warned) AS fp,
    count(*) FILTER (is_late AND NOT is_warned) AS fn,
    count(*) FILTER (NOT is_late AND NOT is_warned) AS tn,
    (tp + tn) / n_rows AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM ${scored_rows}
GROUP BY model_name
