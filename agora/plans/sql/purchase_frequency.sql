-- Distinct orders per person, then persons per frequency and their share.
WITH per_person AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id)::BIGINT AS n
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_unique_id
), g AS (SELECT n AS orders_per_customer, count(*)::BIGINT AS customer_count FROM per_person GROUP BY n),
t AS (SELECT *, sum(customer_count) OVER () AS total FROM g)
SELECT orders_per_customer, customer_count,
  CAST(CAST((20000 * customer_count::HUGEINT + total) // (2 * total) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS customer_pct
FROM t
