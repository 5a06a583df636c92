-- Per number of distinct payment parts of an order: orders, share of all paid orders, voucher orders, mean paid value.
WITH p AS (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments),
o AS (SELECT order_id, count(*)::BIGINT AS parts, max(CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END) AS voucher,
             sum(CAST(payment_value AS DECIMAL(12,2))) AS paid
      FROM p GROUP BY order_id),
g AS (SELECT parts, count(*)::BIGINT AS order_count, sum(voucher)::BIGINT AS voucher_orders,
             CAST(sum(paid) AS DECIMAL(22,2)) AS total, count(paid) AS n
      FROM o GROUP BY parts)
SELECT parts AS payment_parts, order_count,
  CAST(CAST((2 * 10000 * order_count::HUGEINT + sum(order_count) OVER ()) // (2 * sum(order_count) OVER ()) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS order_pct,
  voucher_orders,
  CAST(CAST((2 * CAST(total * 100 AS HUGEINT) + n) // NULLIF(2 * n, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_paid
FROM g
