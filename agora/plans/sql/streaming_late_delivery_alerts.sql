-- One alert per order with a delivered row delivered after its estimate, by text comparison.
WITH t AS (
  SELECT * FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date
)
SELECT order_id,
  arg_max(order_delivered_customer_date, (order_delivered_customer_date, order_estimated_delivery_date)) AS delivered_text,
  arg_max(order_estimated_delivery_date, (order_delivered_customer_date, order_estimated_delivery_date)) AS estimated_text,
  count(*)::BIGINT AS alert_count
FROM t GROUP BY order_id
