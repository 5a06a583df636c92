-- Per seller: distinct lines of current orders with a valid carrier time, and those handed over after the deadline.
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
h AS (SELECT order_id, CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                            THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS handed FROM cur),
l AS (SELECT DISTINCT ON (order_id, order_item_id) order_id, seller_id,
             CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS deadline FROM order_items),
g AS (SELECT l.seller_id, count(*)::BIGINT AS line_count, count(*) FILTER (WHERE h.handed > l.deadline)::BIGINT AS late_count
      FROM l JOIN h ON h.order_id = l.order_id WHERE h.handed IS NOT NULL AND l.deadline IS NOT NULL GROUP BY l.seller_id)
SELECT seller_id, line_count, late_count,
  CAST(CAST((2 * 10000 * late_count::HUGEINT + line_count) // NULLIF(2 * line_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS late_pct
FROM g
