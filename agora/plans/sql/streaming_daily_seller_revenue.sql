-- Distinct lines per seller and day of a valid shipping deadline.
WITH l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items),
t AS (SELECT seller_id, CAST(CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day, CAST(price AS DECIMAL(12,2)) AS price FROM l)
SELECT seller_id, day, count(*)::BIGINT AS line_count, CAST(sum(price) AS DECIMAL(22,2)) AS items_value FROM t WHERE day IS NOT NULL GROUP BY 1, 2
