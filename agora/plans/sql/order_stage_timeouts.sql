-- Orders that took too long to be approved, handed over or delivered, as of the latest purchase.
WITH o AS (SELECT order_id,
    min(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS bought,
    min(CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END) AS approved,
    min(CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END) AS handed,
    min(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) AS delivered,
    bool_or(coalesce(lower(trim(order_status)) IN ('delivered', 'canceled', 'unavailable'), false)) AS final
  FROM shop_orders GROUP BY order_id),
clock AS (SELECT max(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS now FROM shop_orders),
s AS (SELECT order_id, final, 'approval' AS stage, bought + INTERVAL 7 DAY AS deadline, least(approved, handed, delivered) AS ended_at FROM o
  UNION ALL SELECT order_id, final, 'handover', approved + INTERVAL 7 DAY, least(handed, delivered) FROM o
  UNION ALL SELECT order_id, final, 'delivery', handed + INTERVAL 20 DAY, delivered FROM o)
SELECT order_id, stage, deadline, ended_at FROM s
WHERE deadline <= (SELECT now FROM clock) AND (ended_at > deadline OR (ended_at IS NULL AND NOT final))
