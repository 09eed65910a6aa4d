-- Each logged model's rates at every whole percent of threshold.
SELECT
    model_name,
    threshold_pct,
    count(*) FILTER (is_late AND probability >= threshold_pct / 100) AS tp,
    count(*) FILTER (NOT is_late AND probability >= threshold_pct / 100) AS fp,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(count(*) FILTER (is_late), 1) AS recall,
    fp / greatest(count(*) FILTER (NOT is_late), 1) AS false_positive_rate,
    2 * tp / greatest(tp + fp + count(*) FILTER (is_late), 1) AS f1
FROM (SELECT model_name, is_late, probability, unnest(range(101))::INTEGER AS threshold_pct FROM ${scored_rows})
GROUP BY model_name, threshold_pct
