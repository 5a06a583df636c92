-- Kaplan-Meier estimate of the share of orders not yet delivered, per route and day.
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
o AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t,
             CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS d,
             coalesce(lower(trim(order_status)) IN ('delivered', 'canceled', 'unavailable'), false) AS ended FROM cur),
seen AS (SELECT max(greatest(coalesce(t, d), coalesce(d, t))) AS until FROM o),
r AS (SELECT DISTINCT o.order_id, s.seller_state, c.customer_state, date_sub('day', o.t, coalesce(o.d, (SELECT until FROM seen))) AS day, o.d IS NOT NULL AS arrived
      FROM o JOIN (SELECT DISTINCT ON (customer_id) * FROM shop_customers) c ON c.customer_id = o.customer_id
      JOIN order_items i ON i.order_id = o.order_id JOIN sellers s ON s.seller_id = i.seller_id
      WHERE o.t IS NOT NULL AND (o.d >= o.t OR (o.d IS NULL AND NOT o.ended))),
n AS (SELECT seller_state, customer_state, day, count(*) AS orders, count(*) FILTER (WHERE arrived) AS deliveries FROM r GROUP BY ALL),
k AS (SELECT *, sum(orders) OVER (PARTITION BY seller_state, customer_state ORDER BY day DESC) AS at_risk FROM n)
SELECT a.seller_state, a.customer_state, CAST(a.day AS INTEGER) AS day, CAST(a.at_risk AS BIGINT) AS at_risk, a.deliveries,
  (SELECT product(1 - b.deliveries / b.at_risk) FROM k b
   WHERE b.seller_state IS NOT DISTINCT FROM a.seller_state AND b.customer_state IS NOT DISTINCT FROM a.customer_state AND b.deliveries > 0 AND b.day <= a.day) AS undelivered_share
FROM k a WHERE a.deliveries > 0
