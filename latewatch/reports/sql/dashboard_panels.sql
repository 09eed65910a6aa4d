-- The panels from the marts.
WITH deliveries AS ${fct_delivery_performance}, sellers AS ${fct_seller_performance}
SELECT * FROM ${panels}
