-- Every feature's drift per export. Each export is compared with its own copy of the reference.
WITH exported AS (SELECT * FROM ${export_cells} WHERE column_name <> 'is_delayed'),
cells AS (
    SELECT export_date AS part, * FROM exported WHERE dataset = 'current'
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT export_date) FROM exported WHERE dataset = 'current')), *
    FROM exported
    WHERE dataset = 'reference'
)
SELECT
    part AS export_date,
    column_name,
    n_current,
    if(is_text, jensen_shannon, wasserstein) AS score,
    coalesce(score > 0.1, false) AS drifted,
    avg(drifted::INTEGER) OVER (PARTITION BY part) >= 0.5 AS dataset_drift
FROM ${distances}
