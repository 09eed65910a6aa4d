-- Clipped delays, counted in 45 equal bins. Only the last bin includes its end.
WITH delays AS (
    SELECT least(greatest(delay_days, -15), 30) AS delay FROM ${fct_delivery_performance} WHERE delay_days IS NOT NULL
),
span AS (
    SELECT if(min(delay) = max(delay), 0.5, 0) AS margin, min(delay) - margin AS low, max(delay) + margin AS high
    FROM delays
    HAVING count(*) > 0
),
bins AS (
    SELECT
        bin::INTEGER AS bin,
        low + bin * ((high - low) / 45) AS bin_start,
        if(bin = 44, high, low + (bin + 1) * ((high - low) / 45)) AS bin_end
    FROM (SELECT *, unnest(range(45)) AS bin FROM span)
)
SELECT *, (SELECT count(*) FROM delays WHERE delay >= bin_start AND (delay < bin_end OR bin = 44)) AS n_rows
FROM bins
