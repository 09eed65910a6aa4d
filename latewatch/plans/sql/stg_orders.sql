-- Orders with a cleaned status and a typed approval time.
SELECT
    order_id,
    customer_id,
    lower(trim(order_status, ' ')) AS order_status,
    order_purchase_timestamp,
    try_strptime(
        regexp_extract(order_approved_at, '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *$', 1),
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']
    ) AS order_approved_at,
    order_delivered_carrier_date,
    order_delivered_customer_date,
    order_estimated_delivery_date
FROM raw_orders
