-- The sellers that at most four others in their state outsell, with their share of the state's revenue.
SELECT
    seller_id,
    seller_state,
    total_revenue,
    total_orders,
    rank() OVER (state ORDER BY total_revenue DESC NULLS LAST)::INTEGER AS rank_in_state,
    round((1000000 * total_revenue)::DOUBLE / nullif(100 * sum(total_revenue) OVER state, 0)::DOUBLE) / 100
        AS pct_of_state_revenue
FROM ${fct_seller_performance}
WINDOW state AS (PARTITION BY seller_state)
QUALIFY rank_in_state <= 5
