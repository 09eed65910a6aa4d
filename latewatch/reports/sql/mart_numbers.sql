-- The numeric cells of the delivery mart, one per row, nulls included.
-- A made-up row of nulls keeps every column in sight when the mart is empty.
SELECT *
FROM (
    SELECT
        row_number() OVER () AS row_no,
        COLUMNS([
            'delay_days', 'total_delivery_days', 'estimated_delivery_days', 'order_total_value',
            'avg_freight_value', 'n_items', 'payment_installments', 'review_score', 'is_delayed'
        ])::DOUBLE
    FROM ${fct_delivery_performance}
    UNION ALL BY NAME SELECT 0 AS row_no
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
