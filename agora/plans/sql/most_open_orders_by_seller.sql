-- Each seller's greatest number of orders open at once, and the first moment with it.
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
o AS (SELECT order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t,
             CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS e,
             coalesce(lower(trim(order_status)) IN ('created', 'approved', 'invoiced', 'processing'), false) AS waits FROM cur),
s AS (SELECT DISTINCT i.seller_id, o.order_id, o.t, o.e FROM order_items i JOIN o ON o.order_id = i.order_id
      WHERE o.t IS NOT NULL AND (o.e > o.t OR (o.e IS NULL AND o.waits))),
n AS (SELECT a.seller_id, a.t, count(DISTINCT b.order_id) AS open FROM s a JOIN s b ON b.seller_id = a.seller_id AND b.t <= a.t AND (b.e > a.t OR b.e IS NULL)
      GROUP BY a.seller_id, a.t)
SELECT DISTINCT ON (seller_id) seller_id, open AS most_open, t AS reached_at FROM n ORDER BY seller_id, open DESC, t
