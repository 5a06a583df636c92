-- Per seller: current delivered orders with a delivery date and the late share.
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
so AS (SELECT DISTINCT seller_id, order_id FROM order_items),
j AS (SELECT so.seller_id, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
      FROM so JOIN cur o ON o.order_id = so.order_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL),
g AS (SELECT seller_id, count(*)::BIGINT AS order_count, count(*) FILTER (WHERE late)::BIGINT AS late_count FROM j GROUP BY seller_id)
SELECT seller_id, order_count, late_count, CAST(CAST((2 * 10000 * late_count::HUGEINT + order_count) // NULLIF(2 * order_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS late_pct FROM g
