-- One row per current order with distinct lines, payments and reviews reduced per order.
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
l AS (SELECT order_id, count(*)::BIGINT AS line_count, CAST(sum(CAST(price AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS items_value,
             CAST(sum(CAST(freight_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS freight_value
      FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, count(*)::BIGINT AS payment_count, CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS paid_value
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY order_id),
r AS (SELECT order_id, count(DISTINCT review_id)::BIGINT AS review_count, sum(review_score)::HUGEINT AS ss, count(review_score) AS sn
      FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id),
c AS (SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id FROM shop_customers),
t AS (SELECT *, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased_at, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_at FROM cur)
SELECT t.order_id, c.customer_unique_id, t.order_status, t.purchased_at, t.delivered_at,
  coalesce(l.line_count, 0)::BIGINT AS line_count,
  coalesce(l.items_value, 0)::DECIMAL(22,2) AS items_value, coalesce(l.freight_value, 0)::DECIMAL(22,2) AS freight_value,
  coalesce(p.payment_count, 0)::BIGINT AS payment_count, coalesce(p.paid_value, 0)::DECIMAL(22,2) AS paid_value,
  coalesce(r.review_count, 0)::BIGINT AS review_count,
  CAST(CAST((200 * r.ss + r.sn) // NULLIF(2 * r.sn, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_score,
  t.order_delivered_customer_date > t.order_estimated_delivery_date AS is_late,
  CAST(date_sub('day', t.purchased_at, t.delivered_at) AS INTEGER) AS delivery_days
FROM t LEFT JOIN l ON l.order_id = t.order_id LEFT JOIN p ON p.order_id = t.order_id
LEFT JOIN r ON r.order_id = t.order_id LEFT JOIN c ON c.customer_id = t.customer_id
