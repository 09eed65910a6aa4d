-- The weight that gives each class of the training rows the same total.
SELECT
    is_delayed,
    count(*) AS n_rows,
    n_rows / sum(n_rows) OVER () AS share,
    sum(n_rows) OVER () / (n_rows * count(*) OVER ()) AS weight
FROM ${complete_exports}
WHERE is_training
GROUP BY is_delayed
