-- Activity and revenue per cohort of persons and month since the first purchase.
WITH purchases AS (
    SELECT *, date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY person))::DATE AS cohort_month
    FROM ${fct_delivery_performance}
    JOIN (SELECT customer_id, min(customer_unique_id) AS person FROM raw_customers GROUP BY ALL) USING (customer_id)
    WHERE person IS NOT NULL
),
months AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_purchase_timestamp::DATE)::INTEGER AS month_number,
        count(DISTINCT person) AS active_persons,
        sum(order_total_value)::DECIMAL(28, 2) AS revenue
    FROM purchases
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER so_far)::DECIMAL(28, 2) AS cumulative_revenue
FROM months
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_number NULLS LAST)
