-- Purchase time of every order row, NULL when missing or unreadable.
SELECT order_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased_at FROM shop_orders
