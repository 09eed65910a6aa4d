-- Orders, revenue and mean price per seller and address.
SELECT
    seller_id, seller_name, seller_state, seller_city,
    count(DISTINCT order_id) AS total_orders,
    sum(item_total_value)::DECIMAL(28, 2) AS total_revenue,
    (100 * sum(price))::DOUBLE / (100 * count(price)) AS avg_item_price
FROM ${fct_order_items}
GROUP BY ALL
