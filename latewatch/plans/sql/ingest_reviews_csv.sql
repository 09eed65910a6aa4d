-- The loaded review records.
SELECT
    texts[1] AS order_id,
    texts[2] AS review_id,
    TRY_CAST(integers[3] AS INTEGER) AS review_score,
    times[4] AS review_creation_date,
    texts[5] AS review_comment_message
FROM ${judged_records}
WHERE feed = 'order_reviews' AND verdict = 'loaded'
