-- Each order's basket.
SELECT
    order_id,
    count(*) AS n_items,
    sum(item_total_value)::DECIMAL(28, 2) AS order_total_value,
    (100 * sum(freight_value))::DOUBLE / (100 * count(freight_value)) AS avg_freight_value,
    min(seller_state) AS primary_seller_state,
    min(product_category_name) AS primary_product_category
FROM ${fct_order_items}
GROUP BY ALL
