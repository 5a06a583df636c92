-- Per seller: distinct seller-order pairs of current orders, and those whose current status is canceled or unavailable.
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
p AS (SELECT DISTINCT seller_id, order_id FROM order_items),
g AS (SELECT p.seller_id, count(*)::BIGINT AS order_count,
             count(*) FILTER (WHERE lower(trim(o.order_status)) IN ('canceled', 'unavailable'))::BIGINT AS ended_count
      FROM p JOIN cur o ON o.order_id = p.order_id GROUP BY p.seller_id)
SELECT seller_id, order_count, ended_count,
  CAST(CAST((2 * 10000 * ended_count::HUGEINT + order_count) // NULLIF(2 * order_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS ended_pct
FROM g
