-- Each column that a usable header names, with the type that its values allow and their counts.
WITH records AS (
    SELECT
        *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS is_well_quoted,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
        ] AS texts
    FROM csv_lines
    WHERE line <> ''
),
headers AS (
    SELECT feed, file_name, any_value(texts) AS names
    FROM records
    WHERE line_no = 1 AND is_well_quoted AND list_unique(texts) = length(texts)
    GROUP BY feed, file_name
    HAVING count(*) = 1
),
judged AS (
    SELECT feed, names, texts, coalesce(is_well_quoted AND length(texts) = length(names), false) AS is_loaded
    FROM records
    LEFT JOIN headers USING (feed, file_name)
    WHERE line_no <> 1
),
cells AS (
    SELECT
        *,
        try_strptime(
            regexp_extract(text, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']
        ) AS as_time,
        TRY_CAST(if(regexp_full_match(text, '-?\d+'), text, NULL) AS BIGINT) AS as_integer,
        TRY_CAST(if(regexp_full_match(text, '-?\d+(\.\d+)?'), text, NULL) AS DOUBLE) AS parsed,
        if(isfinite(parsed), parsed, NULL) AS as_number
    FROM (SELECT feed, unnest(names) AS column_name, unnest(texts) AS text FROM judged WHERE is_loaded)
),
profiles AS (
    SELECT
        feed,
        column_name,
        CASE
            WHEN regexp_matches(column_name, 'date|timestamp')
                THEN {kind: 'timestamp', n: count(as_time), n_distinct: count(DISTINCT as_time)}
            WHEN count(text) > 0 AND count(as_integer) = count(text)
                THEN {kind: 'bigint', n: count(text), n_distinct: count(DISTINCT as_integer)}
            WHEN count(as_number) = count(text)
                THEN {kind: 'double', n: count(text), n_distinct: count(DISTINCT as_number)}
            ELSE {kind: 'string', n: count(text), n_distinct: count(DISTINCT text)}
        END AS found
    FROM (SELECT DISTINCT feed, unnest(names) AS column_name FROM headers)
    LEFT JOIN cells USING (feed, column_name)
    GROUP BY feed, column_name
),
sizes AS (
    SELECT feed, count(*) FILTER (is_loaded) AS loaded, count(*) FILTER (NOT is_loaded) AS rejected
    FROM judged
    GROUP BY feed
)
SELECT
    feed,
    column_name,
    found.kind AS data_type,
    coalesce(loaded, 0) AS n_loaded,
    coalesce(rejected, 0) AS n_rejected,
    n_loaded - found.n AS n_null,
    found.n_distinct AS n_distinct
FROM profiles
LEFT JOIN sizes USING (feed)
