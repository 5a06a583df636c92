-- All payment rows per payment type, with value per distinct order and share of all value.
WITH g AS (
  SELECT payment_type, count(*)::BIGINT AS payment_count,
         CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue,
         count(DISTINCT order_id) AS orders
  FROM order_payments GROUP BY payment_type
), t AS (SELECT *, CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS total_cents FROM g)
SELECT payment_type, payment_count, revenue,
  CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + orders) // (2 * orders) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_order_value,
  CAST(CAST((20000 * CAST(revenue * 100 AS HUGEINT) + total_cents) // NULLIF(2 * total_cents, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS revenue_pct
FROM t
