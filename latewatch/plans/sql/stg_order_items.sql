-- Order lines with exact money amounts.
SELECT
    order_id,
    order_item_id,
    product_id,
    seller_id,
    price::DECIMAL(18, 2) AS price,
    freight_value::DECIMAL(18, 2) AS freight_value
FROM raw_order_items
