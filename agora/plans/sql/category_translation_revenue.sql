-- Distinct lines of current delivered orders per English category name.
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
l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items)
SELECT coalesce(t.product_category_name_english, pr.product_category_name) AS category_name,
  count(DISTINCT l.order_id)::BIGINT AS order_count, count(*)::BIGINT AS line_count,
  CAST(sum(CAST(l.price AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS items_value
FROM l JOIN cur o ON o.order_id = l.order_id JOIN products pr ON pr.product_id = l.product_id
LEFT JOIN category_translation t ON t.product_category_name = pr.product_category_name
WHERE o.order_status = 'delivered' AND pr.product_category_name IS NOT NULL
GROUP BY 1
