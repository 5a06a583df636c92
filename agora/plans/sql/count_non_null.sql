-- Non-NULL review ids per order status after a left join.
SELECT o.order_status AS status, count(r.review_id)::BIGINT AS review_count
FROM shop_orders o LEFT JOIN order_reviews r ON o.order_id = r.order_id GROUP BY o.order_status
