-- The delivery mart, built from scratch with the updated orders in the place of the raw ones.
WITH updated_orders AS MATERIALIZED ${upsert_orders}
SELECT *
FROM (
    WITH raw_orders AS (SELECT * FROM updated_orders)
    SELECT * FROM ${fct_delivery_performance}
)
