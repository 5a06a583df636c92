-- Per seller: state, orders, distinct lines, item value and mean score of distinct reviews of its orders.
WITH l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items),
s AS (SELECT seller_id, count(DISTINCT order_id)::BIGINT AS order_count, count(*)::BIGINT AS line_count,
             CAST(sum(CAST(price AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS items_value FROM l GROUP BY seller_id),
so AS (SELECT DISTINCT seller_id, order_id FROM l),
r AS (SELECT so.seller_id, sum(d.review_score)::HUGEINT AS ss, count(d.review_score) AS sn
      FROM (SELECT DISTINCT * FROM order_reviews) d JOIN so ON so.order_id = d.order_id GROUP BY so.seller_id)
SELECT s.seller_id, se.seller_state, s.order_count, s.line_count, s.items_value,
  CAST(CAST((200 * r.ss + r.sn) // NULLIF(2 * r.sn, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2)) AS avg_score
FROM s LEFT JOIN sellers se ON se.seller_id = s.seller_id LEFT JOIN r ON r.seller_id = s.seller_id
