-- Delivered rows with a delivery date: late, on time and total by text comparison.
WITH k AS (
  SELECT order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), c AS (
  SELECT count(*) FILTER (WHERE late)::BIGINT AS late_count,
         count(*) FILTER (WHERE NOT late)::BIGINT AS on_time_count,
         count(*)::BIGINT AS order_count
  FROM k
)
SELECT late_count, on_time_count, order_count,
  CAST(CAST((20000 * late_count::HUGEINT + order_count) // NULLIF(2 * order_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS late_pct
FROM c
