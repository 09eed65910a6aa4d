-- Each logged model's recall per seller state, product category and payment type.
SELECT * EXCLUDE (global_precision, global_f1)
FROM ${segment_recalls}
WHERE segment <> 'customer_state'
