-- Distinct lines of current orders per customer state: item value, freight, and freight share.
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
l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items),
c AS (SELECT DISTINCT ON (customer_id) * FROM shop_customers),
g AS (SELECT c.customer_state AS state, CAST(sum(CAST(l.price AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS items_value,
             CAST(sum(CAST(l.freight_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS freight_value
      FROM l JOIN cur o ON o.order_id = l.order_id JOIN c ON c.customer_id = o.customer_id GROUP BY 1)
SELECT state, items_value, freight_value,
  CAST(CAST((2 * 10000 * CAST(freight_value * 100 AS HUGEINT) + CAST((items_value + freight_value) * 100 AS HUGEINT)) // NULLIF(2 * CAST((items_value + freight_value) * 100 AS HUGEINT), 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS freight_pct
FROM g
