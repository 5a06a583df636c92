-- Order rows and date columns holding text that is neither missing nor a valid time.
SELECT order_id, order_status, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS bad_value FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END IS NULL
UNION ALL SELECT order_id, order_status, 'order_approved_at' AS column_name, order_approved_at AS bad_value FROM shop_orders WHERE order_approved_at IS NOT NULL AND order_approved_at <> '' AND CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END IS NULL
UNION ALL SELECT order_id, order_status, 'order_delivered_carrier_date' AS column_name, order_delivered_carrier_date AS bad_value FROM shop_orders WHERE order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date <> '' AND CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END IS NULL
UNION ALL SELECT order_id, order_status, 'order_delivered_customer_date' AS column_name, order_delivered_customer_date AS bad_value FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date <> '' AND CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END IS NULL
UNION ALL SELECT order_id, order_status, 'order_estimated_delivery_date' AS column_name, order_estimated_delivery_date AS bad_value FROM shop_orders WHERE order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date <> '' AND CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END IS NULL
