-- Delivered rows with a delivery date, per customer state; late by text comparison.
WITH j AS (
  SELECT c.customer_state AS state, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), g AS (SELECT state, count(*)::BIGINT AS order_count, count(*) FILTER (WHERE late)::BIGINT AS late_count FROM j GROUP BY state)
SELECT state, order_count, late_count,
  CAST(CAST((20000 * late_count::HUGEINT + order_count) // NULLIF(2 * order_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS late_pct
FROM g
