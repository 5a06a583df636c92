-- Each sold line with the latest earlier sale of its product.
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
l AS (SELECT i.order_id, i.order_item_id, i.product_id, CAST(i.price AS DECIMAL(22,2)) AS price, o.t
      FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) i
      JOIN (SELECT order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS t FROM cur) o ON o.order_id = i.order_id WHERE o.t IS NOT NULL),
m AS (SELECT DISTINCT ON (product_id, t) product_id, t, price FROM l ORDER BY product_id, t, order_id DESC, order_item_id DESC),
s AS (SELECT product_id, t, lag(t) OVER w AS before, lag(price) OVER w AS price FROM m WINDOW w AS (PARTITION BY product_id ORDER BY t))
SELECT l.order_id, l.order_item_id, l.product_id, l.price, s.before AS previous_sold_at, s.price AS previous_price, l.price - s.price AS price_change
FROM l JOIN s ON s.product_id = l.product_id AND s.t = l.t
