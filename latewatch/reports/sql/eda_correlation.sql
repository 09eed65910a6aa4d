-- Pearson's coefficient for every two columns, over the rows where both have a value.
WITH cells AS MATERIALIZED (SELECT * FROM ${mart_numbers} WHERE column_name <> 'review_score')
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(a.value + b.value) AS n_pairs,
    nullif(corr(a.value, b.value), 'nan') AS correlation
FROM cells AS a
JOIN cells AS b USING (row_no)
GROUP BY ALL
