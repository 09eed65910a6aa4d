-- Daily counts of requests per reason, once every request has arrived.
WITH requests AS (
    SELECT *, count(*) OVER (PARTITION BY day) AS day_requests
    FROM (SELECT DISTINCT request_id, requested_at::DATE AS day FROM score_requests)
    JOIN ${validate_requests} USING (request_id)
)
SELECT day, reason, count(*) AS n_requests, day_requests
FROM (SELECT *, unnest(split(coalesce(errors, 'valid'), ',')) AS reason FROM requests)
GROUP BY ALL
