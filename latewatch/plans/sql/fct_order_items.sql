-- The enriched order lines, as published.
SELECT * FROM ${int_order_items_enriched}
