-- Violations per check: rows for not_null and relationships, distinct values for the other two kinds.
SELECT
    model,
    column_name,
    check_name,
    sum(if(is_broken, if(check_name IN ('not_null', 'relationships'), n_rows, 1), 0))::BIGINT AS violations,
    violations = 0 AS passed
FROM ${checked_values}
GROUP BY model, column_name, check_name
