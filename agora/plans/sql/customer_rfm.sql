-- Recency, frequency and monetary value per person over current orders and distinct payments.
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
o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM cur),
as_of_day AS (SELECT CAST(max(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS DATE) + 1 AS d FROM shop_orders),
c AS (SELECT DISTINCT ON (customer_id) * FROM shop_customers),
p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(12,2))) AS paid
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY order_id),
j AS (SELECT c.customer_unique_id, o.order_id, o.t, p.paid FROM o JOIN c ON c.customer_id = o.customer_id LEFT JOIN p ON p.order_id = o.order_id),
g AS (SELECT customer_unique_id, max(t) AS last_purchase, count(DISTINCT order_id)::BIGINT AS frequency,
             CAST(coalesce(sum(paid), 0) AS DECIMAL(22,2)) AS monetary FROM j GROUP BY customer_unique_id)
SELECT customer_unique_id, last_purchase, CAST(date_diff('day', CAST(last_purchase AS DATE), (SELECT d FROM as_of_day)) AS INTEGER) AS recency_days,
  frequency, monetary
FROM g
