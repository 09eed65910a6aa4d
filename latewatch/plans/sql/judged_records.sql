-- Each record of the seven feeds with its verdict, and its fields read as text, times, integers and numbers.
-- A layout has a letter per field: s text, t time, i 32-bit and l 64-bit integer, m money, d double.
WITH layouts (feed, layout) AS (
    VALUES
        ('customers', 'sssss'), ('sellers', 'ssss'), ('products', 'ssdddd'), ('orders', 'ssststtt'),
        ('order_items', 'slssmm'), ('order_payments', 'ssim'), ('order_reviews', 'ssits')
),
records AS (
    SELECT
        *,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
        ] AS texts
    FROM csv_lines
    JOIN layouts USING (feed)
)
SELECT
    feed,
    file_name,
    layout,
    CASE
        WHEN line_no = 1 OR coalesce(line, '') = '' THEN 'skipped'
        WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN 'rejected'
        WHEN length(texts) <> length(layout) THEN 'rejected'
        ELSE 'loaded'
    END AS verdict,
    texts,
    [
        try_strptime(regexp_extract(field, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
        FOR field IN texts
    ] AS times,
    [if(regexp_full_match(field, '-?\d+'), field, NULL) FOR field IN texts] AS integers,
    [if(regexp_full_match(field, '-?\d+(\.\d+)?'), field, NULL) FOR field IN texts] AS numbers
FROM records
