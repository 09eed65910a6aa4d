-- Each logged model's recall per customer state, the lowest first.
SELECT
    model_name,
    value AS customer_state,
    row_number() OVER (PARTITION BY model_name ORDER BY recall, value)::INTEGER AS position,
    * EXCLUDE (model_name, segment, value, n_late)
FROM ${segment_recalls}
WHERE segment = 'customer_state'
