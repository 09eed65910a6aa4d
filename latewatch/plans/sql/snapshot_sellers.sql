-- Seller performance by address as stored. In the label, a letter is upper case unless it follows a letter.
SELECT
    *,
    'Vendedor ' || seller_id[:6] || ' (' || array_to_string(
        [
            if(regexp_matches((' ' || seller_city)[place], '\pL'), lower(seller_city[place]), upper(seller_city[place]))
            FOR place IN generate_series(1, length(seller_city) + 1)
        ],
        ''
    ) || ')' AS seller_name
FROM (
    SELECT
        seller_id,
        seller_state,
        seller_city,
        count(DISTINCT order_id) AS total_orders,
        coalesce(sum(price + freight_value), 0)::DECIMAL(28, 2) AS total_revenue,
        (round_even((100 * sum(price))::DOUBLE / count(price), 0) / 100)::DECIMAL(18, 2) AS avg_item_price
    FROM raw_order_items
    LEFT JOIN raw_sellers USING (seller_id)
    GROUP BY ALL
)
