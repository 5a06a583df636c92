-- Delivered order rows.
SELECT * FROM shop_orders WHERE order_status = 'delivered'
