-- The drift of every exported column, and the verdict on the whole data set.
WITH cells AS (SELECT 0 AS part, * FROM ${export_cells})
SELECT
    column_name,
    if(NOT is_text AND n_values > 5, 'wasserstein', 'jensen_shannon') AS method,
    n_reference,
    n_current,
    if(method = 'wasserstein', wasserstein, jensen_shannon) AS score,
    coalesce(score > 0.1, false) AS drifted,
    avg(drifted::INTEGER) OVER () >= 0.5 AS dataset_drift
FROM ${distances}
