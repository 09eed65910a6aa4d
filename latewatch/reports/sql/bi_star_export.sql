-- How the rows of each fact match those of its dimension.
WITH facts AS (
    SELECT 'dim_customers' AS dimension, customer_id AS id FROM ${fct_delivery_performance}
    UNION ALL SELECT 'dim_sellers', seller_id FROM ${fct_seller_performance}
),
members AS (
    SELECT 'dim_customers' AS dimension, customer_id AS id FROM ${dim_customers}
    UNION ALL SELECT 'dim_sellers', seller_id FROM ${dim_sellers}
),
keys AS (SELECT dimension, id, count(*) AS n FROM members WHERE id IS NOT NULL GROUP BY ALL),
matches AS (SELECT dimension, n FROM facts LEFT JOIN keys USING (dimension, id)),
unused AS (SELECT dimension FROM keys ANTI JOIN facts USING (dimension, id))
SELECT
    *,
    (SELECT count(*) FROM facts WHERE dimension = star.dimension) AS fact_rows,
    (SELECT count(*) FROM members WHERE dimension = star.dimension) AS dimension_rows,
    (SELECT count(*) FROM matches WHERE dimension = star.dimension AND n = 1) AS matched_once,
    (SELECT count(*) FROM matches WHERE dimension = star.dimension AND n > 1) AS matched_many,
    (SELECT count(*) FROM matches WHERE dimension = star.dimension AND n IS NULL) AS unmatched,
    (SELECT count(*) FROM unused WHERE dimension = star.dimension) AS unused_keys,
    NOT EXISTS (SELECT * FROM keys WHERE dimension = star.dimension AND n > 1) AS many_to_one
FROM (
    VALUES ('fct_delivery_performance', 'dim_customers'), ('fct_seller_performance', 'dim_sellers')
) AS star (fact, dimension)
