-- Every order row with each of its reviews, or NULLs.
SELECT o.order_id, o.order_status, r.review_id, r.review_score FROM shop_orders o LEFT JOIN order_reviews r ON o.order_id = r.order_id
