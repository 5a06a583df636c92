-- Distinct card payments per number of installments.
WITH p AS (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments),
g AS (SELECT payment_installments, count(*)::BIGINT AS payment_count,
             CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_value, count(payment_value) AS n
      FROM p WHERE payment_type = 'credit_card' GROUP BY 1)
SELECT payment_installments, payment_count, total_value, CAST(CAST((2 * CAST(total_value * 100 AS HUGEINT) + n) // NULLIF(2 * n, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_value FROM g
