-- Lines, payments and delivered order rows, left-joined to reviews; top five sellers by revenue.
WITH j AS (
  SELECT i.seller_id, i.order_id, CAST(p.payment_value AS DECIMAL(12,2)) AS v, r.review_score
  FROM order_items i
  JOIN order_payments p ON p.order_id = i.order_id
  JOIN shop_orders o ON o.order_id = i.order_id
  LEFT JOIN order_reviews r ON r.order_id = i.order_id
  WHERE o.order_status = 'delivered'
), g AS (
  SELECT seller_id, count(DISTINCT order_id)::BIGINT AS order_count, CAST(sum(v) AS DECIMAL(22,2)) AS revenue,
         sum(review_score)::HUGEINT AS s, count(review_score) AS n
  FROM j GROUP BY seller_id
)
SELECT seller_id, order_count, revenue,
  CAST(CAST((200 * s + n) // NULLIF(2 * n, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_score
FROM g ORDER BY revenue DESC NULLS FIRST, seller_id ASC LIMIT 5
