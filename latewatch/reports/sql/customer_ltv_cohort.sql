-- Activity and revenue per cohort of customer accounts and month since the first purchase.
WITH purchases AS (
    SELECT *, date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ${fct_delivery_performance}
    WHERE customer_id IS NOT NULL
),
months AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_purchase_timestamp::DATE)::INTEGER AS month_number,
        count(DISTINCT customer_id) AS active_customers,
        sum(order_total_value)::DECIMAL(28, 2) AS revenue
    FROM purchases
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER so_far)::DECIMAL(28, 2) AS cumulative_revenue
FROM months
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_number NULLS LAST)
