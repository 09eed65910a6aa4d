-- The size of each class, in the whole mart and in its complete rows.
WITH complete AS (SELECT is_delayed, count(*) AS n FROM ${trainable_rows} GROUP BY ALL)
SELECT
    is_delayed,
    n_rows,
    n_rows / sum(n_rows) OVER () AS share,
    coalesce(complete.n, 0) AS n_complete,
    n_complete / sum(complete.n) OVER () AS complete_share
FROM (SELECT is_delayed, count(*) AS n_rows FROM ${fct_delivery_performance} GROUP BY ALL)
LEFT JOIN complete USING (is_delayed)
