-- Each request's typed features and failing feature names.
WITH requests AS (
    SELECT DISTINCT
        request_id,
        -- DuckDB tolerates trailing commas, NaN and Infinity, which JSON does not have.
        if(
            json_valid(body)
            AND regexp_matches(body, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'),
            body,
            NULL
        ) AS object
    FROM score_requests
),
members AS (
    SELECT
        request_id,
        member.key AS name,
        member.value ->> '$' AS written,
        if(member.type = 'VARCHAR', written, NULL) AS text,
        TRY_CAST(regexp_extract(written, '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS parsed,
        if(isfinite(parsed), parsed, NULL) AS number,
        if(number = floor(number), TRY_CAST(number AS INTEGER), NULL) AS whole
    FROM requests, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
),
features AS (
    SELECT
        request_id,
        max(number) FILTER (name = 'estimated_delivery_days') AS estimated_delivery_days,
        max(number) FILTER (name = 'order_total_value') AS order_total_value,
        max(number) FILTER (name = 'avg_freight_value') AS avg_freight_value,
        max(whole) FILTER (name = 'n_items') AS n_items,
        max(whole) FILTER (name = 'payment_installments') AS payment_installments,
        max(whole) FILTER (name = 'purchase_month' AND whole BETWEEN 1 AND 12) AS purchase_month,
        max(whole) FILTER (name = 'purchase_day_of_week' AND whole BETWEEN 0 AND 6) AS purchase_day_of_week,
        max(text) FILTER (name = 'customer_state') AS customer_state,
        max(text) FILTER (name = 'primary_seller_state') AS primary_seller_state,
        max(text) FILTER (name = 'primary_product_category') AS primary_product_category,
        max(text) FILTER (name = 'payment_type') AS payment_type
    FROM requests
    LEFT JOIN members USING (request_id)
    GROUP BY request_id
),
failures AS (
    SELECT request_id, string_agg(name, ',' ORDER BY name) FILTER (fails) AS names
    FROM (SELECT request_id, COLUMNS(* EXCLUDE request_id) IS NULL FROM features)
    UNPIVOT (fails FOR name IN (COLUMNS(* EXCLUDE request_id)))
    GROUP BY request_id
)
SELECT
    request_id,
    if(names IS NULL, 'valid', 'rejected') AS status,
    if(object IS NULL, 'body', names) AS errors,
    features.* EXCLUDE request_id
FROM requests
JOIN features USING (request_id)
JOIN failures USING (request_id)
