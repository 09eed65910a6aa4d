-- Summary statistics of the mart's eight numeric columns.
SELECT
    column_name,
    count(value) AS n,
    favg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM ${mart_numbers}
WHERE column_name <> 'is_delayed'
GROUP BY column_name
