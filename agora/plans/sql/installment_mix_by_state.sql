-- Distinct credit-card payments per customer state of the current order's account and number of installments.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY CASE lower(trim(order_status)) WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
                 WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 WHEN 'canceled' THEN 7
                 WHEN 'unavailable' THEN 7 ELSE 0 END DESC,
               order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
               order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
               order_estimated_delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1),
c AS (SELECT DISTINCT ON (customer_id) customer_id, customer_state FROM shop_customers),
p AS (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments),
g AS (SELECT c.customer_state, p.payment_installments, count(*)::BIGINT AS payment_count,
             CAST(sum(CAST(p.payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_value, count(p.payment_value) AS n
      FROM p JOIN cur o ON o.order_id = p.order_id JOIN c ON c.customer_id = o.customer_id
      WHERE p.payment_type = 'credit_card' GROUP BY 1, 2)
SELECT customer_state, payment_installments, payment_count, total_value,
  CAST(CAST((2 * CAST(total_value * 100 AS HUGEINT) + n) // NULLIF(2 * n, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_value
FROM g
