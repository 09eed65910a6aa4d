-- The load log once every file has arrived.
SELECT
    feed,
    file_name,
    count(*) FILTER (verdict = 'loaded') AS n_loaded,
    count(*) FILTER (verdict = 'rejected') AS n_rejected,
    count(*) FILTER (verdict = 'skipped') AS n_skipped
FROM ${judged_records}
GROUP BY ALL
