-- Order id and renamed status of every order row.
SELECT order_id, order_status AS status FROM shop_orders
