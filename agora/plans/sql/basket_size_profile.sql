-- Lines joined to payments; per order joined rows and value, then orders per basket size.
WITH j AS (
  SELECT i.order_id, i.order_item_id, CAST(p.payment_value AS DECIMAL(12,2)) AS v
  FROM order_items i JOIN order_payments p ON p.order_id = i.order_id
), per_order AS (
  SELECT order_id, count(order_item_id)::BIGINT AS item_count, sum(v) AS value FROM j GROUP BY order_id
), g AS (
  SELECT item_count, count(*)::BIGINT AS order_count, CAST(sum(value) * 100 AS HUGEINT) AS cents, count(value) AS n
  FROM per_order GROUP BY item_count
)
SELECT item_count, order_count,
  CAST(CAST((2 * cents + n) // NULLIF(2 * n, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_order_value
FROM g
