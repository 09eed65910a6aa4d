-- States with at least 20 rows, by falling late rate.
WITH deliveries AS ${fct_delivery_performance}
SELECT
    row_number() OVER (ORDER BY sum(is_delayed) / count(*) DESC, customer_state)::INTEGER AS position,
    customer_state,
    count(*) AS n_rows,
    sum(is_delayed)::BIGINT AS n_late,
    n_late / n_rows AS late_rate,
    (SELECT avg(is_delayed) FROM deliveries) AS overall_late_rate
FROM deliveries
WHERE customer_state IS NOT NULL
GROUP BY customer_state
HAVING count(*) >= 20
