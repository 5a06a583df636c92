-- Whole delivery days and band of order rows with both texts present; unreadable text gives NULLs.
WITH p AS (
  SELECT order_id,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS b,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS a
  FROM shop_orders WHERE order_purchase_timestamp <> '' AND order_delivered_customer_date <> ''
), d AS (SELECT order_id, CAST(date_sub('day', b, a) AS INTEGER) AS delivery_days FROM p)
SELECT order_id, delivery_days,
  CASE WHEN delivery_days IS NULL THEN NULL
       WHEN delivery_days <= 7 THEN '01 - up to 7 days' WHEN delivery_days <= 14 THEN '02 - 8 to 14 days'
       WHEN delivery_days <= 20 THEN '03 - 15 to 20 days' ELSE '04 - over 20 days' END AS delivery_band
FROM d
