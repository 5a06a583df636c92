-- Per seller state: distinct seller-order pairs with valid approval and carrier times, mean and longest whole days between.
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
t AS (SELECT order_id,
             CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS a,
             CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS c
      FROM cur),
d AS (SELECT order_id, CAST(date_sub('day', a, c) AS BIGINT) AS days FROM t WHERE a IS NOT NULL AND c IS NOT NULL),
p AS (SELECT DISTINCT seller_id, order_id FROM order_items),
g AS (SELECT s.seller_state, count(*)::BIGINT AS order_count, sum(d.days)::HUGEINT AS total, CAST(max(d.days) AS INTEGER) AS max_days
      FROM p JOIN d ON d.order_id = p.order_id JOIN sellers s ON s.seller_id = p.seller_id GROUP BY s.seller_state)
SELECT seller_state, order_count,
  CAST(CAST(sign(total) * ((200 * abs(total) + order_count) // (2 * order_count)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_days,
  max_days
FROM g
