-- The ten sellers with the highest revenue, each with a label.
WITH best AS (
    SELECT
        *,
        row_number() OVER (
            ORDER BY total_revenue DESC NULLS LAST, seller_id, seller_name, seller_state, seller_city
        )::INTEGER AS position
    FROM ${fct_seller_performance}
    QUALIFY position <= 10
)
SELECT
    position,
    seller_id,
    if(count(seller_name) OVER () = 0, 'Vendedor ' || seller_id[:6], coalesce(seller_name, seller_id[:6]))
        AS seller_label,
    coalesce(seller_state, 'N/D') AS seller_state,
    total_revenue
FROM best
