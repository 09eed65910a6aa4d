-- Per feed, the records loaded and rejected, and the fields of loaded records that cannot be read.
WITH feeds AS (
    SELECT unnest(
        ['customers', 'sellers', 'products', 'orders', 'order_items', 'order_payments', 'order_reviews']
    ) AS feed
),
records AS (
    SELECT
        feed,
        verdict,
        length([
            place FOR place IN generate_series(1, length(layout))
            IF texts[place] IS NOT NULL AND CASE layout[place]
                WHEN 't' THEN times[place] IS NULL
                WHEN 'i' THEN TRY_CAST(integers[place] AS INTEGER) IS NULL
                WHEN 'l' THEN TRY_CAST(integers[place] AS BIGINT) IS NULL
                WHEN 'm' THEN TRY_CAST(numbers[place] AS DECIMAL(12, 2)) IS NULL
                WHEN 'd' THEN isfinite(TRY_CAST(numbers[place] AS DOUBLE)) IS NOT TRUE
                ELSE false
            END
        ]) AS n_unreadable
    FROM ${judged_records}
)
SELECT
    feed,
    count(*) FILTER (verdict = 'loaded') AS n_loaded,
    count(*) FILTER (verdict = 'rejected') AS n_rejected,
    coalesce(sum(n_unreadable) FILTER (verdict = 'loaded'), 0)::BIGINT AS n_unreadable
FROM feeds
LEFT JOIN records USING (feed)
GROUP BY feed
