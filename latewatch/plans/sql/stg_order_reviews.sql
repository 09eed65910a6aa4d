-- Reviews without their comments.
SELECT order_id, review_id, review_score, review_creation_date
FROM raw_order_reviews
