-- Whole days from purchase to delivery for order rows with both times valid.
WITH t AS (
  SELECT order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS b, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS a FROM shop_orders
)
SELECT order_id, CAST(date_sub('day', b, a) AS INTEGER) AS delivery_days FROM t WHERE b IS NOT NULL AND a IS NOT NULL
