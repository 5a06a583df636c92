-- Final state of the running payment totals per payment type.
SELECT payment_type, count(*)::BIGINT AS payment_count, CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue
FROM order_payments GROUP BY payment_type
