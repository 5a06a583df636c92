-- Delivered orders joined to accounts and payments, per customer state.
WITH j AS (
  SELECT c.customer_state AS state, o.order_id, CAST(p.payment_value AS DECIMAL(12,2)) AS v
  FROM shop_orders o
  JOIN shop_customers c ON o.customer_id = c.customer_id
  JOIN order_payments p ON p.order_id = o.order_id
  WHERE o.order_status = 'delivered'
), g AS (
  SELECT state, count(DISTINCT order_id)::BIGINT AS order_count, CAST(sum(v) AS DECIMAL(22,2)) AS revenue
  FROM j GROUP BY state
)
SELECT state, order_count, revenue,
  CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + order_count) // (2 * order_count) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_order_value
FROM g
