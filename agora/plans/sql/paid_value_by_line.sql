-- Paid value of each order split over its lines by charge, leftover cents to the largest fractions.
WITH p AS (SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(12,2))) * 100 AS HUGEINT) AS paid
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY order_id),
l AS (SELECT *, CAST((CAST(price AS DECIMAL(12,2)) + CAST(freight_value AS DECIMAL(12,2))) * 100 AS HUGEINT) AS charge
      FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items)),
s AS (SELECT order_id, sum(charge) AS charges, count(*) AS n FROM l GROUP BY order_id),
w AS (SELECT l.*, coalesce(p.paid, 0) AS paid, CASE WHEN charges = 0 THEN 1 ELSE charge END AS weight,
             CASE WHEN charges = 0 THEN n ELSE charges END::HUGEINT AS whole
      FROM l JOIN s ON s.order_id = l.order_id LEFT JOIN p ON p.order_id = l.order_id),
c AS (SELECT *, paid * weight // whole AS cents, paid * weight % whole AS cut FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cut DESC, order_item_id) AS place,
             paid - sum(cents) OVER (PARTITION BY order_id) AS left_over FROM c)
SELECT order_id, order_item_id, product_id, seller_id,
  CAST(CAST(cents + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS allocated_value
FROM r
