-- The seller dimension.
SELECT seller_id, seller_name, seller_city, seller_state
FROM ${stg_sellers}
