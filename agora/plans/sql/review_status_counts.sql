-- Orders left-joined to reviews, per stored status.
SELECT o.order_status AS status, count(*)::BIGINT AS joined_rows, count(r.review_id)::BIGINT AS review_count,
  count(DISTINCT CASE WHEN r.order_id IS NULL THEN o.order_id END)::BIGINT AS unreviewed_orders
FROM shop_orders o LEFT JOIN order_reviews r ON r.order_id = o.order_id
GROUP BY o.order_status
