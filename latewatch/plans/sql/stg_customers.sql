-- Customers, cleaned and typed row for row.
SELECT
    customer_id,
    customer_unique_id,
    TRY_CAST(regexp_extract(customer_zip_code_prefix, '^ *([0-9]{1,9}) *$', 1) AS INTEGER) AS customer_zip_code_prefix,
    lower(trim(customer_city, ' ')) AS customer_city,
    upper(trim(customer_state, ' ')) AS customer_state
FROM raw_customers
