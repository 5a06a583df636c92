-- Final state of the monthly window count: order rows per month of a valid purchase time.
WITH t AS (SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts FROM shop_orders)
SELECT CAST(date_trunc('month', ts) AS DATE) AS window_start, count(*)::BIGINT AS order_count FROM t WHERE ts IS NOT NULL GROUP BY 1
