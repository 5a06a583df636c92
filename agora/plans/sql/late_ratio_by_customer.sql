-- Per person: distinct orders, distinct orders with a late row, orders per late order.
WITH j AS (
  SELECT c.customer_unique_id, o.order_id, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
), g AS (
  SELECT customer_unique_id, count(DISTINCT order_id)::BIGINT AS order_count,
         count(DISTINCT CASE WHEN late THEN order_id END)::BIGINT AS late_count
  FROM j GROUP BY customer_unique_id
)
SELECT customer_unique_id, order_count, late_count, CAST(CAST((2 * 100 * order_count::HUGEINT + late_count) // NULLIF(2 * late_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS orders_per_late FROM g
