-- Distinct lines of current orders with a valid purchase time, per category and purchase month.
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
o AS (SELECT order_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS order_month FROM cur),
l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items)
SELECT pr.product_category_name AS category, o.order_month, count(*)::BIGINT AS line_count,
  count(DISTINCT l.order_id)::BIGINT AS order_count, CAST(sum(CAST(l.price AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS items_value
FROM l JOIN o ON o.order_id = l.order_id JOIN products pr ON pr.product_id = l.product_id
WHERE o.order_month IS NOT NULL
GROUP BY 1, 2
