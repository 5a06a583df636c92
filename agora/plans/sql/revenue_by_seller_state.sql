-- Lines, sellers, payments and delivered order rows joined as given, per seller state.
WITH j AS (
  SELECT s.seller_state, i.seller_id, CAST(p.payment_value AS DECIMAL(12,2)) AS v
  FROM order_items i
  JOIN sellers s ON s.seller_id = i.seller_id
  JOIN order_payments p ON p.order_id = i.order_id
  JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered'
), g AS (
  SELECT seller_state, count(DISTINCT seller_id)::BIGINT AS seller_count, CAST(sum(v) AS DECIMAL(22,2)) AS revenue
  FROM j GROUP BY seller_state
)
SELECT seller_state, seller_count, revenue,
  CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + seller_count) // NULLIF(2 * seller_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS revenue_per_seller
FROM g
