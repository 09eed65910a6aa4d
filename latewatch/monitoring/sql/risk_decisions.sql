-- The service's answer to each logged probability, which is rounded as printed.
SELECT DISTINCT
    score_id,
    row_id,
    model_name,
    round_even(probability::VARCHAR::DECIMAL(30, 25) * 10000, 0)::DOUBLE / 10000 AS delay_probability,
    probability >= 0.5 AS is_delayed_prediction,
    CASE WHEN probability >= 0.7 THEN 'alto' WHEN probability >= 0.4 THEN 'medio' ELSE 'baixo' END AS risk_level
FROM model_scores
WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
