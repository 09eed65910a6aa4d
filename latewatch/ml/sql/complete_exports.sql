-- The exported rows that have all eleven features, and whether a model is trained on each.
SELECT *, coalesce(dataset = 'reference' AND is_delayed IN (0, 1), false) AS is_training
FROM feature_exports
WHERE COLUMNS(* EXCLUDE is_delayed) IS NOT NULL
    AND isfinite(estimated_delivery_days) AND isfinite(order_total_value) AND isfinite(avg_freight_value)
