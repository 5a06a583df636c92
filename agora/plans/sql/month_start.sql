-- Purchase month of every valid purchase time.
WITH t AS (SELECT order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts FROM shop_orders)
SELECT order_id, CAST(date_trunc('month', ts) AS DATE) AS order_month FROM t WHERE ts IS NOT NULL
