-- The Kolmogorov-Smirnov test of each numeric feature within each customer state.
WITH cells AS (
    SELECT customer_state AS part, *
    FROM ${export_cells}
    WHERE customer_state IS NOT NULL AND number IS NOT NULL AND column_name <> 'is_delayed'
)
SELECT
    part AS customer_state,
    column_name,
    n_reference,
    n_current,
    ks_statistic,
    1.358 * sqrt(1 / n_reference + 1 / n_current) AS critical_value,
    ks_statistic > critical_value AS drifted
FROM ${distances}
WHERE n_reference >= 30 AND n_current >= 30
