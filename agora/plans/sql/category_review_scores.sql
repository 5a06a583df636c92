-- Reviews, order rows, lines and products joined as given; categories with at least 50 review rows.
WITH j AS (
  SELECT pr.product_category_name AS category, r.review_id, r.review_score
  FROM order_reviews r
  JOIN shop_orders o ON o.order_id = r.order_id
  JOIN order_items i ON i.order_id = r.order_id
  JOIN products pr ON pr.product_id = i.product_id
  WHERE pr.product_category_name IS NOT NULL
), g AS (
  SELECT category, sum(review_score)::HUGEINT AS s, count(review_score) AS n, count(review_id)::BIGINT AS review_count
  FROM j GROUP BY category
)
SELECT category,
  CAST(CAST((200 * s + n) // NULLIF(2 * n, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_score,
  review_count
FROM g WHERE review_count >= 50
