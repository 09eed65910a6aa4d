-- Each logged model's AUC, from the sum of the late rows' mid-ranks (the Mann-Whitney statistic).
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_name ORDER BY probability)
        + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank
    FROM ${scored_rows}
)
SELECT
    model_name,
    count(*) FILTER (is_late) AS n_late,
    count(*) FILTER (NOT is_late) AS n_on_time,
    (sum(mid_rank) FILTER (is_late) - n_late * (n_late + 1) / 2) / nullif(n_late * n_on_time, 0) AS roc_auc
FROM ranked
GROUP BY model_name
