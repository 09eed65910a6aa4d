-- Box-plot statistics of capped order values and freight, and the 99th percentile of the uncapped ones.
WITH caps (column_name, cap) AS (VALUES ('order_total_value', 1000), ('avg_freight_value', 150)),
amounts AS (
    SELECT
        column_name,
        value,
        if(value > cap, cap, value) AS capped,
        quantile_cont(capped, [0.25, 0.5, 0.75]) OVER (PARTITION BY column_name) AS q,
        capped BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS is_inside
    FROM ${mart_numbers}
    JOIN caps USING (column_name)
)
SELECT
    column_name,
    count(value) AS n,
    q[1] AS q1,
    q[2] AS median,
    q[3] AS q3,
    min(capped) FILTER (is_inside) AS whisker_low,
    max(capped) FILTER (is_inside) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS n_outliers,
    quantile_cont(value, 0.99) AS p99
FROM amounts
GROUP BY ALL
