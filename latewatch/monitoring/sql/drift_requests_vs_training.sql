-- The drift of valid requests from the trainable mart rows, the two standing in for an export.
WITH feature_exports AS (
    SELECT NULL::BIGINT AS row_id, NULL::DATE AS export_date, 'reference' AS dataset, * FROM ${trainable_rows}
    UNION ALL BY NAME
    SELECT 'current' AS dataset, * FROM ${validate_requests} WHERE status = 'valid'
),
cells AS (SELECT 0 AS part, * FROM ${export_cells} WHERE column_name <> 'is_delayed')
SELECT
    column_name,
    n_reference,
    n_current,
    if(is_text, jensen_shannon, wasserstein) AS score,
    coalesce(score > 0.1, false) AS drifted,
    avg(drifted::INTEGER) OVER () >= 0.5 AS dataset_drift
FROM ${distances}
