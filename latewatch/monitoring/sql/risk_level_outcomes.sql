-- How often the orders of each risk level came late.
WITH offered AS (
    SELECT
        *,
        unnest(['baixo', 'medio', 'alto']) AS risk_level,
        CASE WHEN probability >= 0.7 THEN 'alto' WHEN probability >= 0.4 THEN 'medio' ELSE 'baixo' END AS own_level
    FROM ${scored_rows}
)
SELECT
    model_name,
    risk_level,
    count(*) FILTER (own_level = risk_level) AS n_rows,
    count(*) FILTER (own_level = risk_level AND is_late) AS n_late,
    n_late / nullif(n_rows, 0) AS late_rate,
    favg(probability) FILTER (own_level = risk_level) AS mean_probability,
    n_late / nullif(count(*) FILTER (is_late), 0) AS share_of_late
FROM offered
GROUP BY model_name, risk_level
