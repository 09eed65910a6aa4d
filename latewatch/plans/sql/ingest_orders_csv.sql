-- The loaded order records.
SELECT
    texts[1] AS order_id,
    texts[2] AS customer_id,
    texts[3] AS order_status,
    times[4] AS order_purchase_timestamp,
    texts[5] AS order_approved_at,
    times[6] AS order_delivered_carrier_date,
    times[7] AS order_delivered_customer_date,
    times[8] AS order_estimated_delivery_date
FROM ${judged_records}
WHERE feed = 'orders' AND verdict = 'loaded'
