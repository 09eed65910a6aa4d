-- Delivered orders and how late they came. A day has 86,400,000,000 microseconds.
SELECT
    * EXCLUDE order_status,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 864e8 AS delay_days,
    (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 864e8 AS total_delivery_days,
    (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 864e8 AS estimated_delivery_days,
    month(order_purchase_timestamp)::INTEGER AS purchase_month,
    dayofweek(order_purchase_timestamp)::INTEGER AS purchase_day_of_week,
    if(delay_days > 0, 1, 0) AS is_delayed,
    CASE
        WHEN delay_days > 7 THEN 'atraso_grave'
        WHEN delay_days > 0 THEN 'atraso_leve'
        WHEN delay_days > -3 THEN 'no_prazo'
        ELSE 'entregue_adiantado'
    END AS delay_bucket
FROM ${stg_orders}
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
