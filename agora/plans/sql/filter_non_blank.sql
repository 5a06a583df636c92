-- Order rows with both purchase and delivery texts present.
SELECT * FROM shop_orders WHERE order_purchase_timestamp <> '' AND order_delivered_customer_date <> ''
