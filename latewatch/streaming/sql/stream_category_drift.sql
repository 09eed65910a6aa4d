-- The drift and the unseen values of each categorical feature, once every export has arrived.
WITH categories AS (SELECT * FROM ${export_cells} WHERE text IS NOT NULL),
known AS (SELECT DISTINCT column_name, text, true AS is_known FROM categories WHERE dataset = 'reference'),
arrived AS (
    SELECT export_date, column_name, count(*) FILTER (is_known IS NULL) AS n_unseen
    FROM categories
    LEFT JOIN known USING (column_name, text)
    WHERE dataset = 'current'
    GROUP BY ALL
)
SELECT export_date, column_name, n_current, n_unseen, score, drifted
FROM arrived
JOIN ${drift_by_week} USING (export_date, column_name)
