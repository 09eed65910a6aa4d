-- One row per model input: the numeric features, then each categorical feature's values.
SELECT
    (row_number() OVER (ORDER BY column_no, text) - 1)::INTEGER AS position,
    column_name AS feature,
    text AS level,
    count(*) AS n_rows,
    favg(number) AS centre,
    if(min(number) = max(number), 1, stddev_pop(number)) AS scale
FROM ${export_cells}
WHERE column_name <> 'is_delayed' AND row_id IN (SELECT row_id FROM ${complete_exports} WHERE is_training)
GROUP BY column_no, column_name, text
