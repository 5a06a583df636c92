-- Charged and paid value of every order named in any table, with the first mismatch that applies.
WITH l AS (SELECT order_id, sum(CAST(price AS DECIMAL(12,2)) + CAST(freight_value AS DECIMAL(12,2))) AS charged
      FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, coalesce(sum(CAST(payment_value AS DECIMAL(12,2))), 0) AS paid, bool_or(payment_value IS NULL) AS missing
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY order_id),
o AS (SELECT DISTINCT order_id, true AS known FROM shop_orders),
j AS (SELECT order_id, known, charged, paid, missing FROM o FULL JOIN l USING (order_id) FULL JOIN p USING (order_id)),
v AS (SELECT *, coalesce(paid, 0) - coalesce(charged, 0) AS difference FROM j)
SELECT order_id, CAST(coalesce(charged, 0) AS DECIMAL(22,2)) AS charged_value, CAST(coalesce(paid, 0) AS DECIMAL(22,2)) AS paid_value,
  CAST(difference AS DECIMAL(22,2)) AS difference,
  CASE WHEN known IS NULL THEN 'unknown order' WHEN charged IS NULL THEN 'no lines' WHEN paid IS NULL THEN 'no payment'
       WHEN missing THEN 'missing amount' WHEN difference < 0 THEN 'underpaid' WHEN difference > 0 THEN 'overpaid' ELSE 'matched' END AS outcome
FROM v
