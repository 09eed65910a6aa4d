-- A significance test of every feature. The Kolmogorov distribution is summed in its theta-function form.
WITH cells AS (SELECT 0 AS part, * FROM ${export_cells} WHERE column_name <> 'is_delayed'),
numbers AS (
    SELECT *, greatest(ks_statistic / sqrt(1 / n_reference + 1 / n_current), 0.01) AS scaled
    FROM ${distances}
    WHERE NOT is_text
),
tests AS (
    SELECT
        column_name,
        'kolmogorov_smirnov' AS test,
        ks_statistic AS statistic,
        if(
            statistic IS NULL,
            NULL,
            1 - sqrt(2 * pi()) / scaled
            * list_sum([exp(-pow(odd * pi() / scaled, 2) / 8) FOR odd IN range(1, 20000, 2)])
        ) AS p_value
    FROM numbers
    UNION ALL
    SELECT column_name, 'chi_square', statistic, p_value FROM ${drift_chi_square}
)
SELECT *, coalesce(p_value < 0.05, false) AS drifted, avg(drifted::INTEGER) OVER () >= 0.5 AS dataset_drift
FROM tests
