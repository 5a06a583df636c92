-- Every order row with its date texts as zone-less timestamps.
SELECT order_id, order_status,
  CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased_at,
  CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved_at,
  CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS carrier_at,
  CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_at,
  CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated_at
FROM shop_orders
