-- Each usable score once, with the outcome and features of its row.
SELECT *, is_delayed = 1 AS is_late, probability >= 0.5 AS is_warned
FROM (SELECT DISTINCT * FROM model_scores)
JOIN feature_exports USING (row_id)
WHERE model_name IS NOT NULL AND isfinite(probability) AND probability BETWEEN 0 AND 1 AND is_delayed IN (0, 1)
