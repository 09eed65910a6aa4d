-- Sellers, cleaned and typed row for row.
SELECT
    seller_id,
    seller_name,
    TRY_CAST(regexp_extract(seller_zip_code_prefix, '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS seller_zip_code_prefix,
    lower(trim(seller_city, ' ')) AS seller_city,
    upper(trim(seller_state, ' ')) AS seller_state
FROM raw_sellers
