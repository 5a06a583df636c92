-- Per seller state: distinct lines and the share bought in the same state.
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
j AS (SELECT se.seller_state, c.customer_state, l.order_id, CAST(l.price AS DECIMAL(12,2)) AS price
      FROM l JOIN sellers se ON se.seller_id = l.seller_id JOIN cur o ON o.order_id = l.order_id
      JOIN c ON c.customer_id = o.customer_id),
g AS (SELECT seller_state, count(*)::BIGINT AS line_count, count(*) FILTER (WHERE customer_state = seller_state)::BIGINT AS same_state_lines FROM j GROUP BY 1)
SELECT seller_state, line_count, same_state_lines, CAST(CAST((2 * 10000 * same_state_lines::HUGEINT + line_count) // NULLIF(2 * line_count, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS same_state_pct FROM g
