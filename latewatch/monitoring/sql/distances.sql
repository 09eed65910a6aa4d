-- Distances between two samples, per part and column. The including statement names the samples as cells,
-- with the columns part, column_name, dataset ('reference' or 'current'), number and text.
WITH counts AS (
    SELECT
        part,
        column_name,
        number,
        text,
        count(*) FILTER (dataset = 'reference') AS a,
        count(*) FILTER (dataset = 'current') AS b
    FROM cells
    WHERE (number IS NOT NULL OR text IS NOT NULL) AND dataset IN ('reference', 'current')
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        nullif(sum(a) OVER whole, 0) AS a_size,
        nullif(sum(b) OVER whole, 0) AS b_size,
        a / a_size AS p,
        b / b_size AS q,
        (a + b) / (a_size + b_size) AS pooled,
        abs(sum(a) OVER rising / a_size - sum(b) OVER rising / b_size) AS gap,
        coalesce(lead(number) OVER rising - number, 0) AS width
    FROM counts
    WINDOW whole AS (PARTITION BY part, column_name), rising AS (PARTITION BY part, column_name ORDER BY number)
),
measures AS (
    SELECT
        part,
        column_name,
        count(*) AS n_values,
        fsum(gap * width) AS area,
        max(gap) AS ks_statistic,
        sqrt(abs(fsum(p * ln(if(a = 0, 1, 2 * p / (p + q))) + q * ln(if(b = 0, 1, 2 * q / (p + q)))) / 2))
            AS jensen_shannon,
        fsum(pow(a - pooled * a_size, 2) / (pooled * a_size) + pow(b - pooled * b_size, 2) / (pooled * b_size))
            AS chi_square
    FROM shares
    GROUP BY ALL
),
samples AS (
    SELECT
        part,
        column_name,
        count(coalesce(text, number::VARCHAR)) FILTER (dataset = 'reference') AS n_reference,
        count(coalesce(text, number::VARCHAR)) FILTER (dataset = 'current') AS n_current,
        stddev_pop(number) FILTER (dataset = 'reference') AS deviation
    FROM cells
    GROUP BY ALL
)
SELECT
    *,
    area / greatest(deviation, 0.001) AS wasserstein,
    column_name IN ('customer_state', 'primary_seller_state', 'primary_product_category', 'payment_type') AS is_text
FROM samples
LEFT JOIN measures USING (part, column_name)
