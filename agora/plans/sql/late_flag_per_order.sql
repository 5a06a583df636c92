-- Late flag of every order row by text comparison.
SELECT order_id, order_status, order_delivered_customer_date > order_estimated_delivery_date AS is_late FROM shop_orders
