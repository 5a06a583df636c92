-- Order rows per weekday name and number of a valid purchase time.
WITH t AS (SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts FROM shop_orders)
SELECT rpad(dayname(ts), 9, ' ') AS weekday_name, CAST(dayofweek(ts) AS INTEGER) AS weekday_number, count(*)::BIGINT AS order_count
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
