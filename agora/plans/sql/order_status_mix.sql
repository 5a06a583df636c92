-- Order rows per stored status and their percentage of all rows.
WITH g AS (
  SELECT order_status AS status, count(*)::BIGINT AS order_count FROM shop_orders GROUP BY order_status
), t AS (SELECT status, order_count, sum(order_count) OVER () AS total FROM g)
SELECT status, order_count,
  CAST(CAST((20000 * order_count::HUGEINT + total) // (2 * total) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS order_pct
FROM t
