-- Pairs of different products in the same order, found in at least two orders.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS orders_together
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
