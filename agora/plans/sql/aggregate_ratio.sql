-- Distinct orders, exact value and value per distinct order per payment type.
WITH g AS (
  SELECT payment_type, count(DISTINCT order_id)::BIGINT AS order_count,
         CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_value
  FROM order_payments GROUP BY payment_type
)
SELECT payment_type, order_count, total_value,
  CASE WHEN order_count <> 0 THEN CAST(CAST(sign(total_value) * ((2 * abs(CAST(total_value * 100 AS HUGEINT)) + order_count) // (2 * order_count)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) END AS value_per_order
FROM g
