-- The logged models, ranked three ways. F1 decides.
SELECT
    model_name,
    f1,
    accuracy,
    roc_auc,
    row_number() OVER (ORDER BY f1 DESC, model_name)::INTEGER AS f1_rank,
    row_number() OVER (ORDER BY accuracy DESC, model_name)::INTEGER AS accuracy_rank,
    row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name)::INTEGER AS auc_rank,
    f1_rank = 1 AS selected
FROM ${model_metrics}
JOIN ${model_roc_auc} USING (model_name)
