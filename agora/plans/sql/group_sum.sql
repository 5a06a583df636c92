-- Exact payment value per payment type.
SELECT payment_type, CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_value FROM order_payments GROUP BY payment_type
