-- Every order line, once per matching seller row and product row.
SELECT
    order_id, order_item_id, product_id, product_category_name, seller_id, seller_name, seller_state, seller_city,
    price, freight_value, (price + freight_value)::DECIMAL(18, 2) AS item_total_value
FROM ${stg_order_items}
LEFT JOIN ${stg_products} USING (product_id)
LEFT JOIN ${stg_sellers} USING (seller_id)
