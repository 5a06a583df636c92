-- Late and on-time flags of every order row by text comparison.
SELECT order_id, order_status,
  order_delivered_customer_date > order_estimated_delivery_date AS is_late,
  order_delivered_customer_date <= order_estimated_delivery_date AS is_on_time
FROM shop_orders
