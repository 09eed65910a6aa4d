-- The chi-square test of each categorical feature. The density is integrated numerically from the statistic
-- upwards, in steps that grow geometrically.
WITH cells AS (SELECT 0 AS part, * FROM ${export_cells}),
tests AS (
    SELECT
        column_name,
        if(n_values > 1, chi_square, NULL) AS statistic,
        if(statistic IS NULL, NULL, n_values - 1)::INTEGER AS degrees
    FROM ${distances}
    WHERE is_text
)
SELECT
    *,
    list_sum([
        exp((degrees / 2 - 1) * ln(statistic / 2 + beyond) - statistic / 2 - beyond - lgamma(degrees / 2))
        * beyond / 200
        FOR beyond IN [exp(step / 200) FOR step IN range(-16000, 3000)]
    ]) AS p_value,
    coalesce(p_value < 0.05, false) AS drifted
FROM tests
