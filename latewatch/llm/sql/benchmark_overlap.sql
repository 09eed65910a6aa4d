-- Each document's words, those inside a window of a benchmark item, and the items whose windows occur.
WITH texts AS (
    SELECT
        * EXCLUDE text,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item, text FROM benchmark)
),
windows AS (
    SELECT
        item,
        size,
        unnest([
            array_to_string(words[start:start + size - 1], ' ')
            FOR start IN generate_series(1, length(words) - size + 1)
        ]) AS passage
    FROM (SELECT *, least(length(words), 10) AS size FROM texts WHERE item IS NOT NULL)
    WHERE size > 0
),
passages AS (
    SELECT
        doc_id,
        unnest(generate_series(1, length(words) - size + 1)) AS first_word,
        unnest([
            array_to_string(words[start:start + size - 1], ' ')
            FOR start IN generate_series(1, length(words) - size + 1)
        ]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS places,
        count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(first_word, first_word + size)) AS place FROM passages NATURAL JOIN windows)
    GROUP BY doc_id
)
SELECT
    doc_id,
    length(words) AS n_words,
    coalesce(places, 0) AS n_hit,
    coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
